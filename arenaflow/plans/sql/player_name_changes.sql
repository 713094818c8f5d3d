-- Accounts seen under two or more display names.
WITH {{decoded_events}}
SELECT account_id, list_sort(list(DISTINCT player_name) FILTER (WHERE player_name IS NOT NULL)) AS names,
  CAST(count(*) AS BIGINT) AS events
FROM decoded_events WHERE account_id IS NOT NULL
GROUP BY account_id HAVING count(DISTINCT player_name) >= 2
