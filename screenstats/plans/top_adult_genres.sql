-- The five genres with the most adult titles.
SELECT genre, count(*) AS num_titles
FROM (
    SELECT unnest(string_split(genres, ',')) AS genre
    FROM title_basics WHERE coalesce(isAdult <> 0, false)
)
GROUP BY genre
ORDER BY num_titles DESC, genre
LIMIT 5
