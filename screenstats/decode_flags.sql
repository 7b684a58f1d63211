-- Aliases in dump form with the original-title flag decoded (0 false, other integers true).
SELECT titleId, ordering, title, region, language, types, attributes, isOriginalTitle <> 0 AS isOriginalTitle
FROM title_akas
