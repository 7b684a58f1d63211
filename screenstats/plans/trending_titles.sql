-- The twenty titles gaining the most votes over the feed's last seven UTC days.
WITH f AS (SELECT tconst, numVotes, CAST(timezone('UTC', updatedAt) AS DATE) AS day FROM rating_updates),
last AS (SELECT max(day) AS d FROM f),
g AS (
    SELECT tconst, (max(numVotes) - min(numVotes))::BIGINT AS vote_gain
    FROM f, last WHERE f.day >= last.d - 6 GROUP BY tconst
),
top AS (SELECT * FROM g ORDER BY vote_gain DESC, tconst LIMIT 20)
SELECT top.tconst, b.primaryTitle AS primary_title, top.vote_gain
FROM top LEFT JOIN title_basics b ON b.tconst = top.tconst
ORDER BY top.vote_gain DESC, top.tconst
