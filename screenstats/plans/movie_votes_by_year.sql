-- Mean vote count of rated movies per start year.
SELECT b.startYear AS year, avg(r.numVotes)::DOUBLE AS average_popularity
FROM title_basics b JOIN title_ratings r USING (tconst)
WHERE b.titleType = 'movie' AND b.startYear IS NOT NULL
GROUP BY b.startYear
ORDER BY year DESC
