-- Serving table after upserting the latest topic copy per document id.
WITH {{decoded_events}},
updates AS (
  SELECT coalesce(CAST(match_id AS VARCHAR), 'None') || '_' || coalesce(CAST(player_slot AS VARCHAR), 'None') AS doc_id, "timestamp", event_type, match_id, duration, game_mode, radiant_score, dire_score, radiant_win, account_id, player_name, player_slot, team, result, hero_id, hero_name, kills, deaths, assists, kda, gpm, xpm, hero_damage, hero_healing, tower_damage, last_hits, denies, "level"
  FROM decoded_events
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY msg_timestamp DESC, "partition" DESC, "offset" DESC) = 1
),
merged AS (
  SELECT doc_id, "timestamp", event_type, match_id, duration, game_mode, radiant_score, dire_score, radiant_win, account_id, player_name, player_slot, team, result, hero_id, hero_name, kills, deaths, assists, kda, gpm, xpm, hero_damage, hero_healing, tower_damage, last_hits, denies, "level" FROM event_index WHERE doc_id NOT IN (SELECT doc_id FROM updates)
  UNION ALL
  SELECT doc_id, "timestamp", event_type, match_id, duration, game_mode, radiant_score, dire_score, radiant_win, account_id, player_name, player_slot, team, result, hero_id, hero_name, kills, deaths, assists, kda, gpm, xpm, hero_damage, hero_healing, tower_damage, last_hits, denies, "level" FROM updates
)
SELECT * FROM merged
