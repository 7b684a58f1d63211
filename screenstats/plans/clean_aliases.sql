-- Cleaned aliases: aliases with a region only, with id, ordering, title and region.
SELECT titleId AS title_id, ordering, title, region FROM title_akas WHERE region IS NOT NULL
