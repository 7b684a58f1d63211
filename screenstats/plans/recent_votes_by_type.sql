-- Mean vote count per title type over recent rated titles.
SELECT b.titleType AS type, avg(r.numVotes)::DOUBLE AS average_popularity
FROM title_basics b JOIN title_ratings r USING (tconst)
WHERE b.startYear >= year(current_date) - 5
GROUP BY b.titleType
ORDER BY average_popularity DESC NULLS LAST, type NULLS FIRST
