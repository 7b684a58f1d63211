-- Mean number of distinct titles per active (performer, year).
WITH pairs AS (
    SELECT DISTINCT tconst, nconst FROM title_principals WHERE category IN ('self', 'actor', 'actress')
)
SELECT avg(n)::DOUBLE AS avg_titles_per_year
FROM (
    SELECT p.nconst, b.startYear, count(*) AS n
    FROM pairs p JOIN title_basics b USING (tconst)
    WHERE b.startYear IS NOT NULL AND b.titleType IS NOT NULL AND b.titleType <> 'tvSeries'
    GROUP BY p.nconst, b.startYear
)
