-- Serving rows with the ISO timestamp text parsed into an instant.
SELECT doc_id,
  try_strptime("timestamp", ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) AS event_time,
  event_type, match_id, duration, game_mode, radiant_score, dire_score, radiant_win, account_id, player_name,
  player_slot, team, result, hero_id, hero_name, kills, deaths, assists, kda, gpm, xpm, hero_damage,
  hero_healing, tower_damage, last_hits, denies, "level"
FROM event_index
