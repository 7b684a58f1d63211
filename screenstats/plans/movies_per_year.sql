-- Movies per start year, rated or not.
SELECT startYear AS start_year, count(*) AS num_films
FROM title_basics
WHERE titleType = 'movie' AND startYear IS NOT NULL
GROUP BY startYear
ORDER BY start_year DESC
