-- Serving document ids of player events with copies and latest stamp.
WITH {{player_events}}
SELECT coalesce(CAST(match_id AS VARCHAR), 'None') || '_' || CAST(player_slot AS VARCHAR) AS doc_id,
  CAST(count(*) AS BIGINT) AS copies, max("timestamp") AS latest_timestamp
FROM player_events GROUP BY 1
