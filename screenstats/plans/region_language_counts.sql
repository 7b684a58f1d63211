-- Alias rows and distinct titles per (region, language).
SELECT region, language, count(*) AS aliases, count(DISTINCT titleId) AS titles FROM title_akas GROUP BY 1, 2
