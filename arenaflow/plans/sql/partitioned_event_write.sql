-- Decoded events per UTC event date of their timestamp text.
WITH {{decoded_events}}
SELECT CAST(timezone('UTC', try_strptime("timestamp", ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])) AS DATE) AS event_date,
  CAST(count(*) AS BIGINT) AS events
FROM decoded_events GROUP BY 1
