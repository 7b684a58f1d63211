-- People re-encoded to the dump form.
SELECT nconst, primaryName, birthYear, deathYear, primaryProfession, knownForTitles FROM name_basics
