-- Mean rating of rated movies per ten-minute runtime bucket.
SELECT CAST(floor(b.runtimeMinutes / 10) * 10 AS BIGINT) AS "runtime_minutes(+0-10)",
       avg(r.averageRating)::DOUBLE AS average_rating
FROM title_basics b JOIN title_ratings r USING (tconst)
WHERE b.titleType = 'movie' AND b.runtimeMinutes IS NOT NULL
GROUP BY 1
ORDER BY 1
