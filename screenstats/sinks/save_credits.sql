-- Principal credits re-encoded to the dump form.
SELECT tconst, ordering, nconst, category, job, characters FROM title_principals
