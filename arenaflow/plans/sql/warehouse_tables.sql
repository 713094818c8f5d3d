-- Rows of each SQL table over the batch job's outputs.
WITH {{decoded_events}}
SELECT 'matches' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM decoded_events
UNION ALL SELECT 'hero_usage', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT hero_id, hero_name FROM decoded_events)
UNION ALL SELECT 'player_performance', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT account_id, player_name FROM decoded_events)
