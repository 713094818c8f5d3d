-- Messages that are not valid UTF-8 JSON objects, copied unchanged.
WITH {{decoded_events}}
SELECT "partition", "offset", "key", "value", msg_timestamp AS "timestamp"
FROM topic_json WHERE j IS NULL
