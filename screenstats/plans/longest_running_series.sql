-- The five ended TV series with the longest span between start and end year.
SELECT primaryTitle AS primary_title, endYear - startYear AS duration_years
FROM title_basics
WHERE titleType = 'tvSeries' AND primaryTitle IS NOT NULL AND startYear IS NOT NULL AND endYear IS NOT NULL
ORDER BY duration_years DESC, primary_title, tconst
LIMIT 5
