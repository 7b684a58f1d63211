-- Mean number of numbered episode rows per series season.
SELECT avg(n)::DOUBLE AS avg_episodes_in_season
FROM (
    SELECT parentTconst, seasonNumber, count(*) AS n
    FROM title_episode
    WHERE parentTconst IS NOT NULL AND seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL
    GROUP BY parentTconst, seasonNumber
)
