-- Titles re-encoded to the dump form: lists re-joined, the adult flag as 0/1.
SELECT tconst, titleType, primaryTitle, originalTitle, CAST(isAdult <> 0 AS INTEGER) AS isAdult,
       startYear, endYear, runtimeMinutes, genres
FROM title_basics
