-- Per topic partition: counts, offset and time ranges, NULL values.
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
  min("timestamp") AS first_at, max("timestamp") AS last_at, CAST(count(CASE WHEN "value" IS NULL THEN 1 END) AS BIGINT) AS null_values
FROM match_log_messages GROUP BY topic, "partition"
