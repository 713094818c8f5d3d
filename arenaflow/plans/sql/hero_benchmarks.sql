-- Exact percentiles per hero and metric, over the latest copy of each (match_id, player_slot).
WITH {{decoded_events}},
latest_events AS (
  SELECT * FROM decoded_events
  QUALIFY row_number() OVER (PARTITION BY match_id, player_slot
                             ORDER BY msg_timestamp DESC, "partition" DESC, "offset" DESC) = 1
),
metric_values AS (
  SELECT hero_id, unnest(['kda', 'gpm', 'xpm', 'hero_damage', 'tower_damage', 'last_hits']) AS metric,
    unnest([kda, gpm, xpm, hero_damage, tower_damage, last_hits]::DOUBLE[]) AS v
  FROM latest_events WHERE hero_id <> 0
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY hero_id, metric ORDER BY v) AS upto,
    count(*) OVER (PARTITION BY hero_id, metric) AS n
  FROM metric_values WHERE v IS NOT NULL
)
SELECT hero_id, metric, count(*) AS games,
  min(v) FILTER (100 * upto >= 25 * n) AS p25, min(v) FILTER (100 * upto >= 50 * n) AS p50,
  min(v) FILTER (100 * upto >= 75 * n) AS p75, min(v) FILTER (100 * upto >= 90 * n) AS p90,
  min(v) FILTER (100 * upto >= 99 * n) AS p99
FROM ranked GROUP BY hero_id, metric
