-- Key values held by more than one row, and the distinct full rows among them.
WITH k AS (
    SELECT 'title_basics' AS table_name, tconst AS key_value, count(*) AS occurrences, count(DISTINCT (tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres)) AS distinct_rows FROM title_basics GROUP BY tconst
    UNION ALL
    SELECT 'title_ratings', tconst, count(*), count(DISTINCT (tconst, averageRating, numVotes)) FROM title_ratings GROUP BY tconst
    UNION ALL
    SELECT 'name_basics', nconst, count(*), count(DISTINCT (nconst, primaryName, birthYear, deathYear, primaryProfession, knownForTitles)) FROM name_basics GROUP BY nconst
    UNION ALL
    SELECT 'title_principals', tconst || '|' || ordering, count(*), count(DISTINCT (tconst, ordering, nconst, category, job, characters)) FROM title_principals GROUP BY tconst, ordering
    UNION ALL
    SELECT 'title_crew', tconst, count(*), count(DISTINCT (tconst, directors, writers)) FROM title_crew GROUP BY tconst
    UNION ALL
    SELECT 'title_episode', tconst, count(*), count(DISTINCT (tconst, parentTconst, seasonNumber, episodeNumber)) FROM title_episode GROUP BY tconst
    UNION ALL
    SELECT 'title_akas', titleId || '|' || ordering, count(*), count(DISTINCT (titleId, ordering, title, region, language, types, attributes, isOriginalTitle)) FROM title_akas GROUP BY titleId, ordering
)
SELECT * FROM k WHERE occurrences > 1
