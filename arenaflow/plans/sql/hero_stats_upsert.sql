-- Run B's hero statistics upserted over run A's by hero id (stamp NULL).
WITH {{player_events}},
run_stats_a AS (
  SELECT CAST(NULL AS VARCHAR) AS "timestamp", hero_id, hero_name,
    CAST(count(*) AS BIGINT) AS total_picks, CAST(count(CASE WHEN result = 'WIN' THEN 1 END) AS BIGINT) AS total_wins,
    CAST(printf('%.2f', 100 * count(CASE WHEN result = 'WIN' THEN 1 END) / count(*)) AS DOUBLE) AS win_rate,
    CAST(printf('%.2f', sum(kills) / count(*)) AS DOUBLE) AS avg_kills,
    CAST(printf('%.2f', sum(deaths) / count(*)) AS DOUBLE) AS avg_deaths,
    CAST(printf('%.2f', sum(assists) / count(*)) AS DOUBLE) AS avg_assists,
    CAST(printf('%.2f', (CAST(sum(CAST(round(kda * 100) AS BIGINT)) AS DOUBLE) / CAST(100 AS DOUBLE)) / count(*)) AS DOUBLE) AS avg_kda,
    CAST(printf('%.2f', sum(gpm) / count(*)) AS DOUBLE) AS avg_gpm,
    CAST(printf('%.2f', sum(xpm) / count(*)) AS DOUBLE) AS avg_xpm,
    CAST(printf('%.2f', sum(hero_damage) / count(*)) AS DOUBLE) AS avg_hero_damage,
    CAST(printf('%.2f', sum(duration) / count(*)) AS DOUBLE) AS avg_duration
  FROM player_events WHERE fetched_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' GROUP BY hero_id, hero_name
),
run_stats_b AS (
  SELECT CAST(NULL AS VARCHAR) AS "timestamp", hero_id, hero_name,
    CAST(count(*) AS BIGINT) AS total_picks, CAST(count(CASE WHEN result = 'WIN' THEN 1 END) AS BIGINT) AS total_wins,
    CAST(printf('%.2f', 100 * count(CASE WHEN result = 'WIN' THEN 1 END) / count(*)) AS DOUBLE) AS win_rate,
    CAST(printf('%.2f', sum(kills) / count(*)) AS DOUBLE) AS avg_kills,
    CAST(printf('%.2f', sum(deaths) / count(*)) AS DOUBLE) AS avg_deaths,
    CAST(printf('%.2f', sum(assists) / count(*)) AS DOUBLE) AS avg_assists,
    CAST(printf('%.2f', (CAST(sum(CAST(round(kda * 100) AS BIGINT)) AS DOUBLE) / CAST(100 AS DOUBLE)) / count(*)) AS DOUBLE) AS avg_kda,
    CAST(printf('%.2f', sum(gpm) / count(*)) AS DOUBLE) AS avg_gpm,
    CAST(printf('%.2f', sum(xpm) / count(*)) AS DOUBLE) AS avg_xpm,
    CAST(printf('%.2f', sum(hero_damage) / count(*)) AS DOUBLE) AS avg_hero_damage,
    CAST(printf('%.2f', sum(duration) / count(*)) AS DOUBLE) AS avg_duration
  FROM player_events WHERE NOT (fetched_at < TIMESTAMPTZ '2026-04-01 00:00:00+00') GROUP BY hero_id, hero_name
),
keyed_a AS (SELECT * FROM run_stats_a WHERE hero_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hero_id ORDER BY total_picks ASC, hero_name DESC) = 1),
keyed_b AS (SELECT * FROM run_stats_b WHERE hero_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hero_id ORDER BY total_picks ASC, hero_name DESC) = 1)
SELECT hero_id, hero_name, total_picks, total_wins, win_rate, avg_kills, avg_deaths, avg_assists, avg_kda, avg_gpm, avg_xpm, avg_hero_damage, avg_duration, "timestamp" FROM keyed_b
UNION ALL
SELECT hero_id, hero_name, total_picks, total_wins, win_rate, avg_kills, avg_deaths, avg_assists, avg_kda, avg_gpm, avg_xpm, avg_hero_damage, avg_duration, "timestamp" FROM keyed_a WHERE hero_id NOT IN (SELECT hero_id FROM keyed_b)
