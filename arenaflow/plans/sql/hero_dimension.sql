-- The hero catalog as the id -> name dimension.
SELECT hero_id, localized_name AS hero_name FROM hero_catalog
