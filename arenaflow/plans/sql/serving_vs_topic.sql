-- Per match: distinct slots in the topic and in the serving table.
WITH {{decoded_events}},
t AS (SELECT match_id, count(*) AS n FROM (SELECT DISTINCT match_id, player_slot FROM decoded_events WHERE match_id IS NOT NULL) GROUP BY match_id),
s AS (SELECT match_id, count(*) AS n FROM (SELECT DISTINCT match_id, player_slot FROM event_index WHERE match_id IS NOT NULL) GROUP BY match_id)
SELECT coalesce(t.match_id, s.match_id) AS match_id, CAST(coalesce(t.n, 0) AS BIGINT) AS topic_slots,
  CAST(coalesce(s.n, 0) AS BIGINT) AS served_slots,
  CASE WHEN t.n IS NOT NULL AND s.n IS NOT NULL THEN 'both' WHEN t.n IS NOT NULL THEN 'topic_only' ELSE 'serving_only' END AS state
FROM t FULL OUTER JOIN s ON t.match_id = s.match_id
