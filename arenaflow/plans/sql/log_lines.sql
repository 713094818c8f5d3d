-- The pipe-separated log line of every player event.
WITH {{player_events}}
SELECT "timestamp" || ' | ' || event_type || ' | match_id=' || coalesce(CAST(match_id AS VARCHAR), 'None')
  || ' | hero=' || hero_name || ' | player=' || player_name || ' | team=' || team
  || ' | kills=' || kills || ' | deaths=' || deaths || ' | assists=' || assists
  || ' | kda=' || CAST(kda AS VARCHAR) || ' | gpm=' || gpm || ' | xpm=' || xpm
  || ' | result=' || result || ' | duration=' || duration || 's' AS line
FROM player_events
