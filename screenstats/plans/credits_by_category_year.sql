-- Credit rows and distinct people per credit category and title start year.
SELECT p.category, b.startYear AS start_year, count(*) AS credits, count(DISTINCT p.nconst) AS people
FROM title_principals p JOIN title_basics b USING (tconst)
GROUP BY 1, 2
