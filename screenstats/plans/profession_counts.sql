-- People listing each profession, and how many of them have any credit.
WITH c AS (
    SELECT DISTINCT nconst, unnest(string_split(primaryProfession, ',')) AS profession
    FROM name_basics WHERE primaryProfession IS NOT NULL
),
cr AS (SELECT DISTINCT nconst FROM title_principals)
SELECT profession, count(*) AS people, count(cr.nconst) AS credited
FROM c LEFT JOIN cr ON cr.nconst = c.nconst
GROUP BY profession
