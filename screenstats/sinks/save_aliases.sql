-- Aliases re-encoded to the dump form: lists re-joined, the original-title flag as 0/1.
SELECT titleId, ordering, title, region, language, types, attributes,
       CAST(isOriginalTitle <> 0 AS INTEGER) AS isOriginalTitle
FROM title_akas
