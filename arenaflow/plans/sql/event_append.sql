-- Bag union of collector events and decoded topic events.
WITH {{player_events}}, {{decoded_events}}
SELECT 'collector' AS source, "timestamp", event_type, match_id, duration, game_mode, radiant_score, dire_score, radiant_win, account_id, player_name, player_slot, team, result, hero_id, hero_name, kills, deaths, assists, kda, gpm, xpm, hero_damage, hero_healing, tower_damage, last_hits, denies, "level" FROM player_events
UNION ALL
SELECT 'topic' AS source, "timestamp", event_type, match_id, duration, game_mode, radiant_score, dire_score, radiant_win, account_id, player_name, player_slot, team, result, hero_id, hero_name, kills, deaths, assists, kda, gpm, xpm, hero_damage, hero_healing, tower_damage, last_hits, denies, "level" FROM decoded_events
