-- Titles per decade and genre, and their share of the decade's titles.
WITH d AS (
    SELECT row_number() OVER () AS rid, CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade,
           string_split(genres, ',') AS gs
    FROM title_basics WHERE startYear IS NOT NULL
),
tot AS (SELECT decade, count(*) AS n FROM d GROUP BY decade),
g AS (SELECT DISTINCT rid, decade, unnest(gs) AS genre FROM d)
SELECT g.decade, g.genre, count(*) AS num_titles, count(*)::DOUBLE / tot.n AS share
FROM g JOIN tot USING (decade)
GROUP BY g.decade, g.genre, tot.n
