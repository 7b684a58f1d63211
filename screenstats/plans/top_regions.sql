-- The five regions with the most alias rows.
SELECT region, count(*) AS num_translations
FROM title_akas
WHERE region IS NOT NULL
GROUP BY region
ORDER BY num_translations DESC, region
LIMIT 5
