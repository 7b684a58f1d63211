-- The ten best-rated movies with at least 1000 votes in each genre.
WITH cand AS (
    SELECT b.tconst, b.primaryTitle AS primary_title, b.genres, r.averageRating AS average_rating, r.numVotes AS num_votes
    FROM title_basics b JOIN title_ratings r USING (tconst)
    WHERE b.titleType = 'movie' AND r.averageRating IS NOT NULL AND r.numVotes >= 1000
),
g AS (SELECT DISTINCT unnest(string_split(genres, ',')) AS genre, tconst, primary_title, average_rating, num_votes FROM cand)
SELECT genre, rank::INTEGER AS rank, tconst, primary_title, average_rating
FROM (
    SELECT *, row_number() OVER (PARTITION BY genre ORDER BY average_rating DESC, num_votes DESC, tconst) AS rank
    FROM g
)
WHERE rank <= 10
