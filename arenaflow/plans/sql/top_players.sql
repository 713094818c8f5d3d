-- Ten players with the highest rounded average KDA.
WITH {{decoded_events}},
stats AS (
SELECT account_id, player_name,
  CAST(count(*) AS BIGINT) AS games_played,
  CAST(count(CASE WHEN result = 'WIN' THEN 1 END) AS BIGINT) AS wins,
  CASE WHEN (count(kills)) > 0 THEN CAST(((200 * (sum(kills)) + (count(kills))) // (2 * (count(kills)))) AS DOUBLE) / 100 END AS avg_kills,
  CASE WHEN (count(deaths)) > 0 THEN CAST(((200 * (sum(deaths)) + (count(deaths))) // (2 * (count(deaths)))) AS DOUBLE) / 100 END AS avg_deaths,
  CASE WHEN (count(assists)) > 0 THEN CAST(((200 * (sum(assists)) + (count(assists))) // (2 * (count(assists)))) AS DOUBLE) / 100 END AS avg_assists,
  CASE WHEN (100 * count(kda)) > 0 THEN CAST(((200 * (sum(CAST(round(kda * 100) AS BIGINT))) + (100 * count(kda))) // (2 * (100 * count(kda)))) AS DOUBLE) / 100 END AS avg_kda,
  CASE WHEN (count(gpm)) > 0 THEN CAST(((200 * (sum(gpm)) + (count(gpm))) // (2 * (count(gpm)))) AS DOUBLE) / 100 END AS avg_gpm,
  CASE WHEN (count(xpm)) > 0 THEN CAST(((200 * (sum(xpm)) + (count(xpm))) // (2 * (count(xpm)))) AS DOUBLE) / 100 END AS avg_xpm,
  CAST(sum(kills) AS BIGINT) AS total_kills,
  CAST(sum(deaths) AS BIGINT) AS total_deaths,
  CAST(sum(assists) AS BIGINT) AS total_assists,
  CASE WHEN (count(*)) > 0 THEN CAST(((200 * (100 * count(CASE WHEN result = 'WIN' THEN 1 END)) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS win_rate
FROM decoded_events
GROUP BY account_id, player_name
)
SELECT CAST(row_number() OVER (ORDER BY avg_kda DESC NULLS LAST, account_id ASC NULLS LAST, player_name ASC NULLS LAST) AS INTEGER) AS "rank",
  player_name, games_played, avg_kda, win_rate
FROM stats ORDER BY avg_kda DESC NULLS LAST, account_id ASC NULLS LAST, player_name ASC NULLS LAST LIMIT 10
