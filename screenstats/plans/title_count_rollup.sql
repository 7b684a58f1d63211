-- Title and rated-title counts per (type, decade), per type and overall.
WITH f AS (
    SELECT b.titleType AS title_type, CAST(floor(b.startYear / 10) * 10 AS INTEGER) AS decade,
           r.tconst IS NOT NULL AS rated
    FROM title_basics b LEFT JOIN (SELECT DISTINCT tconst FROM title_ratings) r ON r.tconst = b.tconst
)
SELECT CASE grouping(title_type, decade) WHEN 0 THEN 'type_decade' WHEN 1 THEN 'type' ELSE 'all' END AS level,
       title_type, decade, count(*)::BIGINT AS num_titles, count_if(rated)::BIGINT AS rated_titles
FROM f
GROUP BY ROLLUP (title_type, decade)
