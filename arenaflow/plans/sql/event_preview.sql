-- First five decoded events by publish time, partition and offset.
WITH {{decoded_events}}
SELECT "partition", "offset", "timestamp", event_type, match_id, duration, game_mode, radiant_score, dire_score, radiant_win, account_id, player_name, player_slot, team, result, hero_id, hero_name, kills, deaths, assists, kda, gpm, xpm, hero_damage, hero_healing, tower_damage, last_hits, denies, "level" FROM decoded_events
ORDER BY msg_timestamp, "partition", "offset" LIMIT 5
