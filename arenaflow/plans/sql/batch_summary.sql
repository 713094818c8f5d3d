-- Decoded events and the number of hero and player groups.
WITH {{decoded_events}}
SELECT CAST(count(*) AS BIGINT) AS total_events,
  CAST((SELECT count(*) FROM (SELECT DISTINCT hero_id, hero_name FROM decoded_events)) AS BIGINT) AS unique_heroes,
  CAST((SELECT count(*) FROM (SELECT DISTINCT account_id, player_name FROM decoded_events)) AS BIGINT) AS unique_players
FROM decoded_events
