-- Pairs of heroes in one match, over the latest copy of each (match_id, player_slot).
WITH {{decoded_events}},
latest_events AS (
  SELECT * FROM decoded_events
  QUALIFY row_number() OVER (PARTITION BY match_id, player_slot
                             ORDER BY msg_timestamp DESC, "partition" DESC, "offset" DESC) = 1
),
picks AS (SELECT * FROM latest_events WHERE match_id IS NOT NULL AND team IS NOT NULL AND hero_id <> 0)
SELECT CASE WHEN a.team = b.team THEN 'with' ELSE 'against' END AS relation,
  a.hero_id, b.hero_id AS other_hero_id, count(*) AS games,
  count(*) FILTER (a.result = 'WIN') AS wins,
  CAST((200 * 100 * count(*) FILTER (a.result = 'WIN') + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS win_rate
FROM picks a JOIN picks b ON a.match_id = b.match_id AND a.player_slot IS DISTINCT FROM b.player_slot
GROUP BY ALL
