-- Crew re-encoded to the dump form.
SELECT tconst, directors, writers FROM title_crew
