-- Closing vote count per title and UTC day, and its gain over the previous day with updates.
WITH w AS (
    SELECT tconst, CAST(timezone('UTC', updatedAt) AS DATE) AS day, numVotes,
           row_number() OVER (PARTITION BY tconst, CAST(timezone('UTC', updatedAt) AS DATE)
                              ORDER BY updatedAt DESC, receivedAt DESC, updateId DESC) AS rn
    FROM rating_updates
),
d AS (SELECT tconst, day, numVotes FROM w WHERE rn = 1)
SELECT tconst, day, numVotes AS num_votes,
       (numVotes - lag(numVotes) OVER (PARTITION BY tconst ORDER BY day))::BIGINT AS gain
FROM d
