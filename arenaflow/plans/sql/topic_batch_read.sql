-- The whole topic, message columns copied.
SELECT "key", "value", topic, "partition", "offset", "timestamp" FROM match_log_messages
