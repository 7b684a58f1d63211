-- Per series: first and last episode year, years with episodes and years without.
WITH y AS (
    SELECT DISTINCT e.parentTconst AS parent_tconst, b.startYear AS start_year
    FROM title_episode e JOIN title_basics b ON b.tconst = e.tconst
    WHERE b.startYear IS NOT NULL
)
SELECT parent_tconst, min(start_year) AS first_year, max(start_year) AS last_year, count(*) AS active_years,
       (max(start_year) - min(start_year) + 1 - count(*))::BIGINT AS gap_years
FROM y GROUP BY parent_tconst
