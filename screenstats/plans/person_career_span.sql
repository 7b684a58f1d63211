-- First and last credited year and distinct titles per credited person.
SELECT p.nconst, n.primaryName AS primary_name, min(b.startYear) AS first_year, max(b.startYear) AS last_year,
       count(DISTINCT p.tconst) AS num_titles, max(b.startYear) - min(b.startYear) AS span_years
FROM title_principals p
JOIN title_basics b ON b.tconst = p.tconst
LEFT JOIN name_basics n ON n.nconst = p.nconst
WHERE b.startYear IS NOT NULL
GROUP BY p.nconst, n.primaryName
