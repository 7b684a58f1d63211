-- Mean rating of rated titles per adult flag, a missing flag counting as false.
SELECT coalesce(b.isAdult <> 0, false) AS is_adult, avg(r.averageRating)::DOUBLE AS average_rating
FROM title_basics b JOIN title_ratings r USING (tconst)
GROUP BY 1
ORDER BY average_rating DESC NULLS LAST, is_adult
