-- Referenced title and person ids without a row in the table they refer to.
WITH r AS (
    SELECT 'title_ratings.tconst' AS source, tconst AS value, 't' AS target FROM title_ratings
    UNION ALL SELECT 'title_principals.tconst', tconst, 't' FROM title_principals
    UNION ALL SELECT 'title_crew.tconst', tconst, 't' FROM title_crew
    UNION ALL SELECT 'title_episode.tconst', tconst, 't' FROM title_episode
    UNION ALL SELECT 'title_episode.parentTconst', parentTconst, 't' FROM title_episode
    UNION ALL SELECT 'title_akas.titleId', titleId, 't' FROM title_akas
    UNION ALL SELECT 'name_basics.knownForTitles', unnest(string_split(knownForTitles, ',')), 't' FROM name_basics
    UNION ALL SELECT 'title_principals.nconst', nconst, 'p' FROM title_principals
    UNION ALL SELECT 'title_crew.directors', unnest(string_split(directors, ',')), 'p' FROM title_crew
    UNION ALL SELECT 'title_crew.writers', unnest(string_split(writers, ',')), 'p' FROM title_crew
)
SELECT source, value, count(*) AS occurrences
FROM r
WHERE value IS NOT NULL
  AND NOT (target = 't' AND value IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL))
  AND NOT (target = 'p' AND value IN (SELECT nconst FROM name_basics WHERE nconst IS NOT NULL))
GROUP BY source, value
