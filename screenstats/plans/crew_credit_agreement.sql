-- Crew-table directors against director credits, per title.
WITH a AS (
    SELECT DISTINCT tconst, unnest(string_split(directors, ',')) AS nconst FROM title_crew WHERE directors IS NOT NULL
),
p AS (SELECT DISTINCT tconst, nconst FROM title_principals WHERE category = 'director')
SELECT coalesce(a.tconst, p.tconst) AS tconst,
       count_if(a.nconst IS NOT NULL AND p.nconst IS NOT NULL)::BIGINT AS in_both,
       count_if(a.nconst IS NOT NULL AND p.nconst IS NULL)::BIGINT AS crew_only,
       count_if(a.nconst IS NULL AND p.nconst IS NOT NULL)::BIGINT AS credits_only
FROM a FULL JOIN p ON a.tconst = p.tconst AND a.nconst = p.nconst
GROUP BY 1
