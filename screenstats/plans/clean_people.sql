-- Cleaned people: named people only, with id, name and birth year.
SELECT nconst, primaryName AS primary_name, birthYear AS birth_year FROM name_basics WHERE primaryName IS NOT NULL
