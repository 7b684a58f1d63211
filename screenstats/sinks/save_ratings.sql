-- Ratings re-encoded to the dump form.
SELECT tconst, averageRating, numVotes FROM title_ratings
