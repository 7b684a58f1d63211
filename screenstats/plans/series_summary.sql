-- Episodes, seasons, rated episodes and mean episode rating per series.
WITH e AS (
    SELECT e.parentTconst AS tconst, count(*) AS episodes, count(DISTINCT e.seasonNumber) AS seasons,
           count(r.tconst) AS rated_episodes, avg(r.averageRating)::DOUBLE AS mean_episode_rating
    FROM title_episode e LEFT JOIN title_ratings r ON r.tconst = e.tconst
    GROUP BY e.parentTconst
)
SELECT b.tconst, b.primaryTitle AS primary_title, coalesce(e.episodes, 0) AS episodes,
       coalesce(e.seasons, 0) AS seasons, coalesce(e.rated_episodes, 0) AS rated_episodes, e.mean_episode_rating
FROM title_basics b LEFT JOIN e ON e.tconst = b.tconst
WHERE b.titleType IN ('tvSeries', 'tvMiniSeries')
