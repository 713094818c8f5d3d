-- The serving table built from every landed file version: events of each
-- decodable version, stamped with its modification time, the newest version
-- (then greater path, then later players element) winning per document id.
WITH versions AS (
  SELECT path, modified_at, CASE WHEN json_valid(content) THEN content END AS j0 FROM match_files
),
docs AS (
  SELECT path, modified_at,
    CASE WHEN json_type(j, '$.match_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.match_id') AS BIGINT) END AS match_id,
    CASE WHEN json_type(j, '$.duration') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.duration') AS INTEGER) END AS duration,
    CASE WHEN json_type(j, '$.game_mode') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.game_mode') AS INTEGER) END AS game_mode,
    CASE WHEN json_type(j, '$.radiant_score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.radiant_score') AS INTEGER) END AS radiant_score,
    CASE WHEN json_type(j, '$.dire_score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.dire_score') AS INTEGER) END AS dire_score,
    CASE WHEN json_type(j, '$.radiant_win') = 'BOOLEAN' THEN json_extract_string(j, '$.radiant_win') = 'true' END AS radiant_win,
    CASE WHEN json_type(j, '$.players') = 'ARRAY' THEN json_extract(j, '$.players') END AS players_json
  FROM (SELECT path, modified_at, j0 AS j FROM versions WHERE j0 IS NOT NULL AND json_type(j0) = 'OBJECT')
),
elements AS (
  SELECT d.*, u.p, u.pos
  FROM docs d, unnest(CAST(d.players_json AS JSON[])) WITH ORDINALITY AS u(p, pos)
),
players AS (
  SELECT path, modified_at, match_id, duration, game_mode, radiant_score, dire_score, radiant_win, pos,
    CASE WHEN json_type(p, '$.account_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.account_id') AS BIGINT) END AS account_id,
    CASE WHEN json_type(p, '$.personaname') = 'VARCHAR' THEN json_extract_string(p, '$.personaname') END AS personaname,
    CASE WHEN json_type(p, '$.player_slot') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.player_slot') AS INTEGER) END AS "player_slot",
    CASE WHEN json_type(p, '$.hero_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.hero_id') AS INTEGER) END AS "hero_id",
    CASE WHEN json_type(p, '$.kills') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.kills') AS INTEGER) END AS "kills",
    CASE WHEN json_type(p, '$.deaths') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.deaths') AS INTEGER) END AS "deaths",
    CASE WHEN json_type(p, '$.assists') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.assists') AS INTEGER) END AS "assists",
    CASE WHEN json_type(p, '$.gold_per_min') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.gold_per_min') AS INTEGER) END AS "gold_per_min",
    CASE WHEN json_type(p, '$.xp_per_min') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.xp_per_min') AS INTEGER) END AS "xp_per_min",
    CASE WHEN json_type(p, '$.hero_damage') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.hero_damage') AS INTEGER) END AS "hero_damage",
    CASE WHEN json_type(p, '$.hero_healing') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.hero_healing') AS INTEGER) END AS "hero_healing",
    CASE WHEN json_type(p, '$.tower_damage') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.tower_damage') AS INTEGER) END AS "tower_damage",
    CASE WHEN json_type(p, '$.last_hits') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.last_hits') AS INTEGER) END AS "last_hits",
    CASE WHEN json_type(p, '$.denies') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.denies') AS INTEGER) END AS "denies",
    CASE WHEN json_type(p, '$.level') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.level') AS INTEGER) END AS "level"
  FROM elements WHERE json_type(p) = 'OBJECT'
),
events AS (
  SELECT path, modified_at, pos,
    strftime(modified_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS "timestamp",
    'MATCH_END' AS event_type, match_id,
    coalesce(duration, 0) AS duration, coalesce(game_mode, 0) AS game_mode,
    coalesce(radiant_score, 0) AS radiant_score, coalesce(dire_score, 0) AS dire_score, radiant_win,
    account_id,
    CASE WHEN personaname IS NULL OR personaname = '' THEN 'Anonymous' ELSE personaname END AS player_name,
    coalesce(player_slot, 0) AS player_slot,
    CASE WHEN coalesce(player_slot, 0) < 128 THEN 'Radiant' ELSE 'Dire' END AS team,
    hero_id,
    coalesce(kills, 0) AS kills, coalesce(deaths, 0) AS deaths, coalesce(assists, 0) AS assists,
    coalesce(gold_per_min, 0) AS gpm, coalesce(xp_per_min, 0) AS xpm,
    coalesce(hero_damage, 0) AS hero_damage, coalesce(hero_healing, 0) AS hero_healing,
    coalesce(tower_damage, 0) AS tower_damage, coalesce(last_hits, 0) AS last_hits,
    coalesce(denies, 0) AS denies, coalesce("level", 0) AS "level"
  FROM players WHERE coalesce(hero_id, 0) <> 0
),
named AS (
  SELECT e.*,
    CASE WHEN e.radiant_win IS NULL THEN 'UNKNOWN'
         WHEN (e.team = 'Radiant') = e.radiant_win THEN 'WIN' ELSE 'LOSS' END AS result,
    coalesce(h.localized_name, 'Unknown Hero (' || CAST(e.hero_id AS VARCHAR) || ')') AS hero_name,
    CAST(printf('%.2f', (e.kills + e.assists) / greatest(e.deaths, 1)) AS DOUBLE) AS kda,
    coalesce(CAST(e.match_id AS VARCHAR), 'None') || '_' || CAST(e.player_slot AS VARCHAR) AS doc_id
  FROM events e LEFT JOIN hero_catalog h ON h.hero_id = e.hero_id
)
SELECT doc_id, "timestamp", event_type, match_id, duration, game_mode, radiant_score, dire_score, radiant_win,
  account_id, player_name, player_slot, team, result, hero_id, hero_name, kills, deaths, assists, kda, gpm, xpm,
  hero_damage, hero_healing, tower_damage, last_hits, denies, "level"
FROM named
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified_at DESC, path DESC, pos DESC) = 1
