-- Known-for titles per person: how many, how many exist, how many are rated, mean rating.
WITH k AS (
    SELECT DISTINCT nconst, unnest(string_split(knownForTitles, ',')) AS tconst
    FROM name_basics WHERE knownForTitles IS NOT NULL
),
t AS (SELECT DISTINCT tconst FROM title_basics)
SELECT k.nconst, count(*) AS known_for, count(t.tconst) AS found, count(r.tconst) AS rated,
       avg(r.averageRating)::DOUBLE AS mean_rating
FROM k LEFT JOIN t ON t.tconst = k.tconst LEFT JOIN title_ratings r ON r.tconst = k.tconst
GROUP BY k.nconst
