-- One row per match id from its latest published event.
WITH {{decoded_events}},
distinct_matches AS (
  SELECT match_id, duration, radiant_win, radiant_score, dire_score FROM decoded_events
  QUALIFY row_number() OVER (PARTITION BY match_id
                             ORDER BY msg_timestamp DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT * FROM distinct_matches
