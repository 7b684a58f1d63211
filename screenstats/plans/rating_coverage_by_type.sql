-- Titles, rated titles and unrated titles per title type.
SELECT b.titleType AS title_type, count(*) AS titles, count(r.tconst) AS rated, count(*) - count(r.tconst) AS unrated
FROM title_basics b LEFT JOIN (SELECT DISTINCT tconst FROM title_ratings) r ON r.tconst = b.tconst
GROUP BY b.titleType
