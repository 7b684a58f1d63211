-- Performer credits per movie in each age bracket of the performer at release.
WITH c AS (
    SELECT p.tconst, b.startYear - n.birthYear AS age
    FROM title_principals p
    JOIN title_basics b ON b.tconst = p.tconst
    JOIN name_basics n ON n.nconst = p.nconst
    WHERE p.category IN ('self', 'actor', 'actress')
      AND b.titleType = 'movie' AND b.startYear IS NOT NULL
      AND n.primaryName IS NOT NULL AND n.birthYear IS NOT NULL
),
m AS (SELECT count(DISTINCT tconst) AS movies FROM c),
g AS (
    SELECT * FROM (VALUES
        (1, '0-12', NULL, 13), (2, '13-17', 13, 18), (3, '18-25', 18, 26),
        (4, '26-39', 26, 40), (5, '40-59', 40, 60), (6, '60+', 60, NULL)
    ) v(pos, label, lo, hi)
)
SELECT g.label AS age_group,
       CASE WHEN m.movies > 0 THEN
           (SELECT count(*) FROM c WHERE (g.lo IS NULL OR c.age >= g.lo) AND (g.hi IS NULL OR c.age < g.hi))::DOUBLE
           / m.movies
       END AS avg_num_actors
FROM g, m
ORDER BY g.pos
