-- Mean votes of rated titles per number of credit rows.
SELECT c.n AS num_people, avg(r.numVotes)::DOUBLE AS average_popularity
FROM (SELECT tconst, count(*) AS n FROM title_principals GROUP BY tconst) c
JOIN title_ratings r USING (tconst)
GROUP BY c.n
ORDER BY num_people
