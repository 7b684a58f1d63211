-- Ratings with each title's latest update applied; titles only in the feed inserted.
WITH w AS (
    SELECT * FROM (
        SELECT tconst, averageRating, numVotes, updatedAt,
               row_number() OVER (PARTITION BY tconst ORDER BY updatedAt DESC, receivedAt DESC, updateId DESC) AS rn
        FROM rating_updates
    ) WHERE rn = 1
)
SELECT coalesce(w.tconst, r.tconst) AS tconst,
       CASE WHEN w.tconst IS NOT NULL THEN w.averageRating ELSE r.averageRating END AS average_rating,
       CASE WHEN w.tconst IS NOT NULL THEN w.numVotes ELSE r.numVotes END AS num_votes,
       timezone('UTC', w.updatedAt) AS updated_at
FROM title_ratings r FULL JOIN w ON w.tconst = r.tconst
