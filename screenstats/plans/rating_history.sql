WITH moments AS (
  SELECT tconst, updatedAt, averageRating, numVotes FROM rating_updates
  QUALIFY row_number() OVER (PARTITION BY tconst, updatedAt ORDER BY receivedAt DESC, updateId DESC) = 1
), marked AS (
  SELECT *, lag(averageRating) OVER w AS rating_before, lag(numVotes) OVER w AS votes_before, row_number() OVER w AS place
  FROM moments WINDOW w AS (PARTITION BY tconst ORDER BY updatedAt)
)
SELECT tconst, updatedAt AS valid_from, lead(updatedAt) OVER (PARTITION BY tconst ORDER BY updatedAt) AS valid_to,
  averageRating AS average_rating, numVotes AS num_votes
FROM marked
WHERE place = 1 OR averageRating IS DISTINCT FROM rating_before OR numVotes IS DISTINCT FROM votes_before
