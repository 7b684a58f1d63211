-- Highest mean rating over popular movies and series, for performers with five or more of them.
WITH pairs AS (
    SELECT DISTINCT tconst, nconst FROM title_principals WHERE category IN ('self', 'actor', 'actress')
),
pop AS (
    SELECT b.tconst, r.averageRating AS average_rating
    FROM title_basics b JOIN title_ratings r USING (tconst)
    WHERE b.titleType IN ('movie', 'tvSeries') AND r.numVotes > 100
),
per AS (
    SELECT p.nconst, count(*) AS n, avg(pop.average_rating)::DOUBLE AS average_rating
    FROM pairs p JOIN pop USING (tconst)
    GROUP BY p.nconst
    HAVING count(*) >= 5
)
SELECT n.primaryName AS primary_name, per.average_rating
FROM per JOIN name_basics n USING (nconst)
WHERE n.primaryName IS NOT NULL
ORDER BY per.average_rating DESC NULLS LAST, per.nconst
LIMIT 5
