-- Titles in dump form with genres split on every comma.
SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes,
       string_split(genres, ',') AS genres
FROM title_basics
