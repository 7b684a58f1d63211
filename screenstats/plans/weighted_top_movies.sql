-- Movies ranked by vote-weighted rating (m = 25000 minimum votes), top 250.
WITH rated AS (
    SELECT b.tconst, b.primaryTitle AS primary_title, r.averageRating AS R, r.numVotes AS v
    FROM title_basics b JOIN title_ratings r USING (tconst)
    WHERE b.titleType = 'movie' AND r.averageRating IS NOT NULL
),
c AS (SELECT avg(R) AS C FROM rated)
SELECT tconst, primary_title, v AS num_votes,
       v::DOUBLE / (v + 25000) * R + 25000.0 / (v + 25000) * c.C AS weighted_rating
FROM rated, c
WHERE v >= 25000
ORDER BY weighted_rating DESC, tconst
LIMIT 250
