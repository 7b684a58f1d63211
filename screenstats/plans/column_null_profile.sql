-- Rows, NULLs and distinct non-NULL values per column of each raw table.
WITH cells AS (
    SELECT 'title_basics' AS table_name, unnest(['tconst', 'titleType', 'primaryTitle', 'originalTitle', 'isAdult', 'startYear', 'endYear', 'runtimeMinutes', 'genres']) AS column_name,
           unnest([tconst, titleType, primaryTitle, originalTitle, isAdult::VARCHAR, startYear::VARCHAR, endYear::VARCHAR, runtimeMinutes::VARCHAR, genres]) AS value
    FROM title_basics
    UNION ALL
    SELECT 'title_ratings', unnest(['tconst', 'averageRating', 'numVotes']), unnest([tconst, averageRating::VARCHAR, numVotes::VARCHAR]) FROM title_ratings
    UNION ALL
    SELECT 'name_basics', unnest(['nconst', 'primaryName', 'birthYear', 'deathYear', 'primaryProfession', 'knownForTitles']),
           unnest([nconst, primaryName, birthYear::VARCHAR, deathYear::VARCHAR, primaryProfession, knownForTitles]) FROM name_basics
    UNION ALL
    SELECT 'title_principals', unnest(['tconst', 'ordering', 'nconst', 'category', 'job', 'characters']),
           unnest([tconst, ordering::VARCHAR, nconst, category, job, characters]) FROM title_principals
    UNION ALL
    SELECT 'title_crew', unnest(['tconst', 'directors', 'writers']), unnest([tconst, directors, writers]) FROM title_crew
    UNION ALL
    SELECT 'title_episode', unnest(['tconst', 'parentTconst', 'seasonNumber', 'episodeNumber']),
           unnest([tconst, parentTconst, seasonNumber::VARCHAR, episodeNumber::VARCHAR]) FROM title_episode
    UNION ALL
    SELECT 'title_akas', unnest(['titleId', 'ordering', 'title', 'region', 'language', 'types', 'attributes', 'isOriginalTitle']),
           unnest([titleId, ordering::VARCHAR, title, region, language, types, attributes, isOriginalTitle::VARCHAR]) FROM title_akas
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count
FROM cells GROUP BY 1, 2
