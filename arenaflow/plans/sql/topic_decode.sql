-- Every message with its 27 decoded fields; rejects give all NULL.
WITH {{decoded_events}}
SELECT m."partition", m."offset", e."timestamp", e.event_type, e.match_id, e.duration, e.game_mode, e.radiant_score, e.dire_score, e.radiant_win, e.account_id, e.player_name, e.player_slot, e.team, e.result, e.hero_id, e.hero_name, e.kills, e.deaths, e.assists, e.kda, e.gpm, e.xpm, e.hero_damage, e.hero_healing, e.tower_damage, e.last_hits, e.denies, e."level"
FROM match_log_messages m LEFT JOIN decoded_events e ON e."partition" = m."partition" AND e."offset" = m."offset"
