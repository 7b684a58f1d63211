-- Names of the crew-table directors of the ten most-voted recent rated movies.
WITH hits AS (
    SELECT b.tconst
    FROM title_basics b JOIN title_ratings r USING (tconst)
    WHERE b.titleType = 'movie' AND b.startYear >= year(current_date) - 5
    ORDER BY r.numVotes DESC NULLS LAST, b.tconst
    LIMIT 10
),
ids AS (
    SELECT DISTINCT unnest(string_split(c.directors, ',')) AS nconst
    FROM title_crew c JOIN hits USING (tconst)
)
SELECT n.primaryName AS name
FROM name_basics n
WHERE n.primaryName IS NOT NULL AND n.nconst IN (SELECT nconst FROM ids)
ORDER BY name
