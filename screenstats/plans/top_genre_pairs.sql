-- The ten most frequent pairs of unequal genres at two positions of a title's list.
WITH g AS (
    SELECT row_number() OVER () AS rid, string_split(genres, ',') AS gs
    FROM title_basics WHERE genres IS NOT NULL
),
e AS (SELECT rid, unnest(gs) AS genre, generate_subscripts(gs, 1) AS pos FROM g)
SELECT least(a.genre, b.genre) AS genre_1, greatest(a.genre, b.genre) AS genre_2, count(*) AS frequency
FROM e a JOIN e b ON a.rid = b.rid AND a.pos < b.pos AND a.genre <> b.genre
GROUP BY 1, 2
ORDER BY frequency DESC, genre_1, genre_2
LIMIT 10
