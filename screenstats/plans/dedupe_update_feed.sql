-- One row per delivery of the rating update feed.
SELECT DISTINCT updateId AS update_id, tconst, averageRating AS average_rating, numVotes AS num_votes,
       timezone('UTC', updatedAt) AS updated_at, timezone('UTC', receivedAt) AS received_at
FROM rating_updates
