-- Mean duration over event rows with a match id.
WITH {{decoded_events}}
SELECT CAST(avg(duration) AS DOUBLE) AS avg_duration FROM decoded_events WHERE match_id IS NOT NULL
