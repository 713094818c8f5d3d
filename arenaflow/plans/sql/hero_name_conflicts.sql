-- Hero ids carried under two or more names.
WITH {{decoded_events}}
SELECT hero_id, list_sort(list(DISTINCT hero_name) FILTER (WHERE hero_name IS NOT NULL)) AS names,
  CAST(count(*) AS BIGINT) AS events,
  arg_min(hero_name, ("timestamp", hero_name)) FILTER (WHERE "timestamp" IS NOT NULL AND hero_name IS NOT NULL) AS first_name,
  arg_max(hero_name, ("timestamp", hero_name)) FILTER (WHERE "timestamp" IS NOT NULL AND hero_name IS NOT NULL) AS last_name
FROM decoded_events WHERE hero_id IS NOT NULL
GROUP BY hero_id HAVING count(DISTINCT hero_name) >= 2
