-- Rows per serving table; the hero statistics table does not exist among the inputs.
SELECT 'event_index' AS table_name, CAST(count(*) AS BIGINT) AS doc_count FROM event_index
UNION ALL SELECT 'hero_stats_serving', CAST(0 AS BIGINT)
