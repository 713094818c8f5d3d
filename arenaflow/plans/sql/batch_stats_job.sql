-- Rows of each table the batch job writes.
WITH {{decoded_events}}
SELECT 'match_events' AS output_table, CAST(count(*) AS BIGINT) AS row_count FROM decoded_events
UNION ALL SELECT 'hero_stats', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT hero_id, hero_name FROM decoded_events)
UNION ALL SELECT 'player_performance', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT account_id, player_name FROM decoded_events)
UNION ALL SELECT 'match_trends', CAST(1 AS BIGINT)
