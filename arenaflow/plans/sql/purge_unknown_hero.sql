-- Documents removed for hero id 0 and documents left.
SELECT 'event_index' AS table_name, CAST(count(CASE WHEN hero_id = 0 THEN 1 END) AS BIGINT) AS deleted,
  CAST(count(CASE WHEN hero_id IS NULL OR hero_id <> 0 THEN 1 END) AS BIGINT) AS remaining
FROM event_index
