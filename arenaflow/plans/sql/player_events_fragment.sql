-- Player events derived from match_details in DuckDB, a fragment used by the
-- other reference queries. Rows keep fetched_at and the element position.
detail_players AS (
  SELECT d.*, u.p, u.pos
  FROM match_details d, unnest(d.players) WITH ORDINALITY AS u(p, pos)
),
player_events_raw AS (
  SELECT
    strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS "timestamp",
    'MATCH_END' AS event_type,
    match_id,
    coalesce(duration, 0) AS duration,
    coalesce(game_mode, 0) AS game_mode,
    coalesce(radiant_score, 0) AS radiant_score,
    coalesce(dire_score, 0) AS dire_score,
    radiant_win,
    p.account_id AS account_id,
    CASE WHEN p.personaname IS NULL OR p.personaname = '' THEN 'Anonymous' ELSE p.personaname END AS player_name,
    coalesce(p.player_slot, 0) AS player_slot,
    CASE WHEN coalesce(p.player_slot, 0) < 128 THEN 'Radiant' ELSE 'Dire' END AS team,
    p.hero_id AS hero_id,
    coalesce(p.kills, 0) AS kills,
    coalesce(p.deaths, 0) AS deaths,
    coalesce(p.assists, 0) AS assists,
    coalesce(p.gold_per_min, 0) AS gpm,
    coalesce(p.xp_per_min, 0) AS xpm,
    coalesce(p.hero_damage, 0) AS hero_damage,
    coalesce(p.hero_healing, 0) AS hero_healing,
    coalesce(p.tower_damage, 0) AS tower_damage,
    coalesce(p.last_hits, 0) AS last_hits,
    coalesce(p.denies, 0) AS denies,
    coalesce(p."level", 0) AS "level",
    fetched_at, pos
  FROM detail_players
  WHERE coalesce(p.hero_id, 0) <> 0
),
player_events AS (
  SELECT e."timestamp", e.event_type, e.match_id, e.duration, e.game_mode, e.radiant_score, e.dire_score,
    e.radiant_win, e.account_id, e.player_name, e.player_slot, e.team,
    CASE WHEN e.radiant_win IS NULL THEN 'UNKNOWN'
         WHEN (e.team = 'Radiant') = e.radiant_win THEN 'WIN' ELSE 'LOSS' END AS result,
    e.hero_id,
    coalesce(h.localized_name, 'Unknown Hero (' || CAST(e.hero_id AS VARCHAR) || ')') AS hero_name,
    e.kills, e.deaths, e.assists,
    CAST(printf('%.2f', (e.kills + e.assists) / greatest(e.deaths, 1)) AS DOUBLE) AS kda,
    e.gpm, e.xpm, e.hero_damage, e.hero_healing, e.tower_damage, e.last_hits, e.denies, e."level",
    e.fetched_at, e.pos
  FROM player_events_raw e LEFT JOIN hero_catalog h ON h.hero_id = e.hero_id
)
