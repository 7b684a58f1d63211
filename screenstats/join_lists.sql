-- Loaded people with list columns joined back: equal to the dump's strings.
SELECT nconst, primaryName AS primary_name, birthYear AS birth_year, deathYear AS death_year,
       primaryProfession AS primary_profession, knownForTitles AS known_for_titles
FROM name_basics
