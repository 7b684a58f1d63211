-- Movies per start year with gaps filled, year-over-year change and running total.
WITH per AS (
    SELECT startYear AS y, count(*) AS n FROM title_basics
    WHERE titleType = 'movie' AND startYear IS NOT NULL GROUP BY 1
),
yrs AS (SELECT unnest(range(min(y), max(y) + 1)) AS y FROM per),
f AS (SELECT yrs.y, coalesce(per.n, 0) AS n FROM yrs LEFT JOIN per USING (y))
SELECT y::INTEGER AS start_year, n::BIGINT AS num_films,
       (n - coalesce(lag(n) OVER (ORDER BY y), 0))::BIGINT AS change,
       (sum(n) OVER (ORDER BY y))::BIGINT AS cumulative
FROM f
