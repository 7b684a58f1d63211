-- Raw rows breaking a domain rule, one row per broken rule.
SELECT 'title_basics' AS table_name, tconst AS row_key, 'adult_flag' AS rule, isAdult::VARCHAR AS value FROM title_basics WHERE isAdult NOT IN (0, 1)
UNION ALL SELECT 'title_basics', tconst, 'year_order', endYear::VARCHAR FROM title_basics WHERE endYear < startYear
UNION ALL SELECT 'name_basics', nconst, 'life_order', deathYear::VARCHAR FROM name_basics WHERE deathYear < birthYear
UNION ALL SELECT 'title_ratings', tconst, 'rating_range', averageRating::VARCHAR FROM title_ratings WHERE averageRating < 1.0 OR averageRating > 10.0
UNION ALL SELECT 'title_ratings', tconst, 'votes_range', numVotes::VARCHAR FROM title_ratings WHERE numVotes < 0
UNION ALL SELECT 'title_episode', tconst, 'season_range', seasonNumber::VARCHAR FROM title_episode WHERE seasonNumber < 1
UNION ALL SELECT 'title_episode', tconst, 'episode_range', episodeNumber::VARCHAR FROM title_episode WHERE episodeNumber < 1
UNION ALL SELECT 'title_akas', titleId, 'original_flag', isOriginalTitle::VARCHAR FROM title_akas WHERE isOriginalTitle NOT IN (0, 1)
