-- Mean over parent series of their highest season number.
SELECT avg(s)::DOUBLE AS avg_num_seasons
FROM (
    SELECT parentTconst, max(seasonNumber) AS s
    FROM title_episode
    WHERE parentTconst IS NOT NULL AND seasonNumber IS NOT NULL
    GROUP BY parentTconst
)
