-- Per hero statistics over decoded topic events (run stamp left NULL).
WITH {{decoded_events}}
SELECT hero_id, hero_name,
  CAST(count(*) AS BIGINT) AS total_picks,
  CAST(count(CASE WHEN result = 'WIN' THEN 1 END) AS BIGINT) AS total_wins,
  CASE WHEN (count(kills)) > 0 THEN CAST(((200 * (sum(kills)) + (count(kills))) // (2 * (count(kills)))) AS DOUBLE) / 100 END AS avg_kills,
  CASE WHEN (count(deaths)) > 0 THEN CAST(((200 * (sum(deaths)) + (count(deaths))) // (2 * (count(deaths)))) AS DOUBLE) / 100 END AS avg_deaths,
  CASE WHEN (count(assists)) > 0 THEN CAST(((200 * (sum(assists)) + (count(assists))) // (2 * (count(assists)))) AS DOUBLE) / 100 END AS avg_assists,
  CASE WHEN (100 * count(kda)) > 0 THEN CAST(((200 * (sum(CAST(round(kda * 100) AS BIGINT))) + (100 * count(kda))) // (2 * (100 * count(kda)))) AS DOUBLE) / 100 END AS avg_kda,
  CASE WHEN (count(gpm)) > 0 THEN CAST(((200 * (sum(gpm)) + (count(gpm))) // (2 * (count(gpm)))) AS DOUBLE) / 100 END AS avg_gpm,
  CASE WHEN (count(xpm)) > 0 THEN CAST(((200 * (sum(xpm)) + (count(xpm))) // (2 * (count(xpm)))) AS DOUBLE) / 100 END AS avg_xpm,
  CASE WHEN (count(hero_damage)) > 0 THEN CAST(((200 * (sum(hero_damage)) + (count(hero_damage))) // (2 * (count(hero_damage)))) AS DOUBLE) / 100 END AS avg_hero_damage,
  CASE WHEN (count(tower_damage)) > 0 THEN CAST(((200 * (sum(tower_damage)) + (count(tower_damage))) // (2 * (count(tower_damage)))) AS DOUBLE) / 100 END AS avg_tower_damage,
  CASE WHEN (count(last_hits)) > 0 THEN CAST(((200 * (sum(last_hits)) + (count(last_hits))) // (2 * (count(last_hits)))) AS DOUBLE) / 100 END AS avg_last_hits,
  CASE WHEN (count(duration)) > 0 THEN CAST(((200 * (sum(duration)) + (count(duration))) // (2 * (count(duration)))) AS DOUBLE) / 100 END AS avg_duration,
  CASE WHEN (count(*)) > 0 THEN CAST(((200 * (100 * count(CASE WHEN result = 'WIN' THEN 1 END)) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS win_rate,
  CAST(NULL AS VARCHAR) AS "timestamp"
FROM decoded_events
GROUP BY hero_id, hero_name
