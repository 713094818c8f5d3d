-- One summary row over distinct matches.
WITH {{decoded_events}},
distinct_matches AS (
  SELECT match_id, duration, radiant_win, radiant_score, dire_score FROM decoded_events
  QUALIFY row_number() OVER (PARTITION BY match_id
                             ORDER BY msg_timestamp DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT CAST(count(*) AS BIGINT) AS total_matches,
  CASE WHEN (count(duration)) > 0 THEN CAST(((2 * (sum(duration)) + (count(duration))) // (2 * (count(duration)))) AS DOUBLE) / 1 END AS avg_duration_seconds,
  CAST(count(CASE WHEN radiant_win = true THEN 1 END) AS BIGINT) AS radiant_wins,
  CAST(count(CASE WHEN radiant_win = false THEN 1 END) AS BIGINT) AS dire_wins,
  CASE WHEN (count(radiant_score)) > 0 THEN CAST(((200 * (sum(radiant_score)) + (count(radiant_score))) // (2 * (count(radiant_score)))) AS DOUBLE) / 100 END AS avg_radiant_score,
  CASE WHEN (count(dire_score)) > 0 THEN CAST(((200 * (sum(dire_score)) + (count(dire_score))) // (2 * (count(dire_score)))) AS DOUBLE) / 100 END AS avg_dire_score,
  max(duration) AS longest_match,
  min(duration) AS shortest_match
FROM distinct_matches
