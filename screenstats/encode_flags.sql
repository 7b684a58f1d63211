-- Loaded titles with the adult flag encoded back as 0/1.
SELECT tconst, titleType AS title_type, primaryTitle AS primary_title, originalTitle AS original_title,
       CAST(isAdult <> 0 AS INTEGER) AS is_adult, startYear AS start_year, endYear AS end_year,
       runtimeMinutes AS runtime_minutes, string_split(genres, ',') AS genres
FROM title_basics
