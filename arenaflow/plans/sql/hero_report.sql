-- Top-ten report lines of the run's hero statistics.
WITH {{player_events}},
run_stats_all AS (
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
  FROM player_events  GROUP BY hero_id, hero_name
)
SELECT CAST(row_number() OVER (ORDER BY total_picks DESC, hero_id ASC NULLS LAST, hero_name ASC NULLS LAST) AS INTEGER) AS "rank",
  printf('%-25s %6d %6d %6.1f%% %4.1f/%4.1f/%4.1f %7.2f', hero_name, total_picks, total_wins, win_rate,
         avg_kills, avg_deaths, avg_assists, avg_kda) AS line
FROM run_stats_all ORDER BY total_picks DESC, hero_id ASC NULLS LAST, hero_name ASC NULLS LAST LIMIT 10
