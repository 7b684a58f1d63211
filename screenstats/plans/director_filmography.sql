-- Movies, rated movies, mean rating and total votes per crew-table director.
WITH d AS (
    SELECT DISTINCT tconst, unnest(string_split(directors, ',')) AS nconst FROM title_crew WHERE directors IS NOT NULL
),
m AS (SELECT DISTINCT tconst FROM title_basics WHERE titleType = 'movie')
SELECT d.nconst, count(*) AS movies, count(r.tconst) AS rated_movies, avg(r.averageRating)::DOUBLE AS mean_rating,
       coalesce(sum(coalesce(r.numVotes, 0)), 0)::BIGINT AS total_votes
FROM d JOIN m ON m.tconst = d.tconst LEFT JOIN title_ratings r ON r.tconst = d.tconst
GROUP BY d.nconst
