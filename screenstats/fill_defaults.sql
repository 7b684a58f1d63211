-- Loaded titles with a missing adult flag set to false.
SELECT tconst, titleType AS title_type, primaryTitle AS primary_title, originalTitle AS original_title,
       coalesce(isAdult <> 0, false) AS is_adult, startYear AS start_year, endYear AS end_year,
       runtimeMinutes AS runtime_minutes, string_split(genres, ',') AS genres
FROM title_basics
