-- Matches published more than once, with slots whose copies differ.
WITH {{decoded_events}},
per_slot AS (
  SELECT match_id, player_slot, count(*) AS copies,
    count(DISTINCT (event_type, match_id, duration, game_mode, radiant_score, dire_score, radiant_win, account_id, player_name, player_slot, team, result, hero_id, hero_name, kills, deaths, assists, kda, gpm, xpm, hero_damage, hero_healing, tower_damage, last_hits, denies, "level")) AS variants
  FROM decoded_events WHERE match_id IS NOT NULL GROUP BY match_id, player_slot
)
SELECT match_id, CAST(sum(copies) AS BIGINT) AS messages, CAST(count(*) AS BIGINT) AS slots,
  CAST(max(copies) AS BIGINT) AS max_copies, CAST(count(CASE WHEN variants > 1 THEN 1 END) AS BIGINT) AS changed_slots
FROM per_slot GROUP BY match_id HAVING max(copies) > 1
