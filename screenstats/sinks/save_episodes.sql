-- Episodes re-encoded to the dump form.
SELECT tconst, parentTconst, seasonNumber, episodeNumber FROM title_episode
