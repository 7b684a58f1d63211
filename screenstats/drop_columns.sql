-- Loaded people without death year, professions and known-for titles.
SELECT nconst, primaryName AS primary_name, birthYear AS birth_year FROM name_basics
