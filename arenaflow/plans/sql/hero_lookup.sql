-- Picked hero ids with names, catalog flag and pick counts.
WITH picks AS (
  SELECT u.p.hero_id AS hero_id, count(*) AS picks
  FROM match_details d, unnest(d.players) AS u(p)
  WHERE u.p.hero_id IS NOT NULL AND u.p.hero_id <> 0 GROUP BY 1
)
SELECT p.hero_id, coalesce(h.localized_name, 'Unknown Hero (' || CAST(p.hero_id AS VARCHAR) || ')') AS hero_name,
  h.hero_id IS NOT NULL AS in_catalog, CAST(p.picks AS BIGINT) AS picks
FROM picks p LEFT JOIN hero_catalog h ON h.hero_id = p.hero_id
