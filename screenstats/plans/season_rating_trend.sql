-- Mean episode rating per season and change from the previous season of the series.
WITH s AS (
    SELECT e.parentTconst AS parent_tconst, e.seasonNumber AS season_number, count(*) AS episodes,
           avg(r.averageRating)::DOUBLE AS mean_rating
    FROM title_episode e LEFT JOIN title_ratings r ON r.tconst = e.tconst
    WHERE e.seasonNumber IS NOT NULL
    GROUP BY 1, 2
)
SELECT parent_tconst, season_number, episodes, mean_rating,
       mean_rating - lag(mean_rating) OVER (PARTITION BY parent_tconst ORDER BY season_number) AS rating_change
FROM s
