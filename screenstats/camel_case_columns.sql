-- Loaded ratings renamed back to camelCase.
SELECT tconst, averageRating, numVotes FROM title_ratings
