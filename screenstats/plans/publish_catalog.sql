-- per table: all rows, distinct rows, and of those the ones whose titles and people exist
WITH titles AS (SELECT tconst AS id FROM title_basics), people AS (SELECT nconst AS id FROM name_basics),
title_basics_kept AS (SELECT * FROM (SELECT DISTINCT * FROM title_basics) WHERE true),
title_ratings_kept AS (SELECT * FROM (SELECT DISTINCT * FROM title_ratings) WHERE tconst IN (FROM titles)),
name_basics_kept AS (SELECT * FROM (SELECT DISTINCT * FROM name_basics) WHERE true),
title_principals_kept AS (SELECT * FROM (SELECT DISTINCT * FROM title_principals) WHERE tconst IN (FROM titles) AND nconst IN (FROM people)),
title_crew_kept AS (SELECT * FROM (SELECT DISTINCT * FROM title_crew) WHERE tconst IN (FROM titles)),
title_episode_kept AS (SELECT * FROM (SELECT DISTINCT * FROM title_episode) WHERE tconst IN (FROM titles) AND parentTconst IN (FROM titles)),
title_akas_kept AS (SELECT * FROM (SELECT DISTINCT * FROM title_akas) WHERE titleId IN (FROM titles)),
counts AS (
  SELECT 'title_basics' AS table_name, (SELECT count(*) FROM title_basics) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM title_basics)) AS distinct_rows,
    0 AS removed_elements, (SELECT count(*) FROM title_basics_kept) AS rows_out
  UNION ALL SELECT 'title_ratings' AS table_name, (SELECT count(*) FROM title_ratings) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM title_ratings)) AS distinct_rows,
    0 AS removed_elements, (SELECT count(*) FROM title_ratings_kept) AS rows_out
  UNION ALL SELECT 'name_basics' AS table_name, (SELECT count(*) FROM name_basics) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM name_basics)) AS distinct_rows,
    (SELECT count(*) FROM (SELECT unnest(string_split(knownForTitles, ',')) AS id FROM name_basics_kept) WHERE id NOT IN (FROM titles)) AS removed_elements, (SELECT count(*) FROM name_basics_kept) AS rows_out
  UNION ALL SELECT 'title_principals' AS table_name, (SELECT count(*) FROM title_principals) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM title_principals)) AS distinct_rows,
    0 AS removed_elements, (SELECT count(*) FROM title_principals_kept) AS rows_out
  UNION ALL SELECT 'title_crew' AS table_name, (SELECT count(*) FROM title_crew) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM title_crew)) AS distinct_rows,
    (SELECT count(*) FROM (SELECT unnest(string_split(directors, ',')) AS id FROM title_crew_kept) WHERE id NOT IN (FROM people)) + (SELECT count(*) FROM (SELECT unnest(string_split(writers, ',')) AS id FROM title_crew_kept) WHERE id NOT IN (FROM people)) AS removed_elements, (SELECT count(*) FROM title_crew_kept) AS rows_out
  UNION ALL SELECT 'title_episode' AS table_name, (SELECT count(*) FROM title_episode) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM title_episode)) AS distinct_rows,
    0 AS removed_elements, (SELECT count(*) FROM title_episode_kept) AS rows_out
  UNION ALL SELECT 'title_akas' AS table_name, (SELECT count(*) FROM title_akas) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM title_akas)) AS distinct_rows,
    0 AS removed_elements, (SELECT count(*) FROM title_akas_kept) AS rows_out
)
SELECT table_name, rows_in, rows_in - distinct_rows AS repeated_rows, distinct_rows - rows_out AS orphan_rows, removed_elements, rows_out
FROM counts
