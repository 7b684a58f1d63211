-- For the five directors with the highest mean votes, their least-voted rated title.
WITH d AS (
    SELECT p.nconst, p.tconst, r.numVotes AS v
    FROM title_principals p JOIN title_ratings r USING (tconst)
    WHERE p.category = 'director'
),
m AS (SELECT nconst, avg(v) AS mean_votes FROM d GROUP BY nconst),
top AS (SELECT nconst FROM m ORDER BY mean_votes DESC NULLS LAST, nconst LIMIT 5),
pick AS (
    SELECT nconst, tconst FROM (
        SELECT d.nconst, d.tconst,
               row_number() OVER (PARTITION BY d.nconst ORDER BY d.v ASC NULLS FIRST, d.tconst) AS rn
        FROM d JOIN top USING (nconst)
    ) WHERE rn = 1
)
SELECT n.primaryName AS director_name, b.primaryTitle AS title_name
FROM pick
JOIN name_basics n ON n.nconst = pick.nconst
JOIN title_basics b ON b.tconst = pick.tconst
WHERE n.primaryName IS NOT NULL
ORDER BY director_name, title_name NULLS FIRST
