-- Missing and repeated episode numbers per series season.
SELECT parentTconst AS parent_tconst, seasonNumber AS season_number, max(episodeNumber) AS max_episode,
       count(DISTINCT episodeNumber) AS numbered,
       (greatest(max(episodeNumber), 0) - count(DISTINCT CASE WHEN episodeNumber >= 1 THEN episodeNumber END))::BIGINT AS missing,
       count(*) - count(DISTINCT episodeNumber) AS repeated
FROM title_episode
WHERE seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL
GROUP BY 1, 2
