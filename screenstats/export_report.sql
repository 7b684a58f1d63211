-- The first report question as exported to its single TSV file.
WITH x AS (
    SELECT unnest(string_split(b.genres, ',')) AS genre, r.averageRating AS average_rating
    FROM title_basics b JOIN title_ratings r USING (tconst)
    WHERE b.startYear >= year(current_date) - 5
)
SELECT genre, avg(average_rating)::DOUBLE AS average_rating
FROM x GROUP BY genre
ORDER BY average_rating DESC NULLS LAST, genre
LIMIT 5
