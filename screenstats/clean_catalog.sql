-- Row counts of the three cleaned tables.
SELECT 'title_basics' AS table_name, count(*) AS row_count FROM title_basics
UNION ALL SELECT 'name_basics', count(*) FROM name_basics WHERE primaryName IS NOT NULL
UNION ALL SELECT 'title_akas', count(*) FROM title_akas WHERE region IS NOT NULL
