-- Most-voted rated movie of each start year, all ties kept.
WITH c AS (
    SELECT b.startYear AS start_year, b.primaryTitle AS primary_title, r.numVotes AS num_votes
    FROM title_basics b JOIN title_ratings r USING (tconst)
    WHERE b.titleType = 'movie' AND b.primaryTitle IS NOT NULL AND b.startYear IS NOT NULL
),
m AS (SELECT start_year, max(num_votes) AS best FROM c GROUP BY start_year)
SELECT c.start_year, c.primary_title
FROM c JOIN m USING (start_year)
WHERE m.best IS NULL OR c.num_votes = m.best
ORDER BY c.start_year DESC, c.primary_title
