-- Mean votes of rated titles per number of alias rows with a region.
SELECT a.n AS num_regions, avg(r.numVotes)::DOUBLE AS average_popularity
FROM (SELECT titleId AS tconst, count(*) AS n FROM title_akas WHERE region IS NOT NULL GROUP BY titleId) a
JOIN title_ratings r USING (tconst)
GROUP BY a.n
ORDER BY num_regions
