-- Decoded topic events in DuckDB: one row per message whose value is valid
-- UTF-8 holding one JSON object. A field that is absent or of another JSON
-- type is NULL. Used as a fragment by the other reference queries.
topic_values AS (
  SELECT "partition", "offset", "timestamp" AS msg_timestamp, "key", "value",
         CASE WHEN "value" IS NOT NULL THEN try(decode("value")) END AS s
  FROM match_log_messages
),
topic_json AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s)
                  AND json_type(CASE WHEN json_valid(s) THEN s END) = 'OBJECT' THEN s END AS j
  FROM topic_values
),
decoded_events AS (
  SELECT "partition", "offset", msg_timestamp,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS "timestamp",
    CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END AS event_type,
    CASE WHEN json_type(j, '$.match_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.match_id') AS BIGINT) END AS match_id,
    CASE WHEN json_type(j, '$.duration') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.duration') AS INTEGER) END AS duration,
    CASE WHEN json_type(j, '$.game_mode') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.game_mode') AS INTEGER) END AS game_mode,
    CASE WHEN json_type(j, '$.radiant_score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.radiant_score') AS INTEGER) END AS radiant_score,
    CASE WHEN json_type(j, '$.dire_score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.dire_score') AS INTEGER) END AS dire_score,
    CASE WHEN json_type(j, '$.radiant_win') = 'BOOLEAN' THEN json_extract_string(j, '$.radiant_win') = 'true' END AS radiant_win,
    CASE WHEN json_type(j, '$.account_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.account_id') AS BIGINT) END AS account_id,
    CASE WHEN json_type(j, '$.player_name') = 'VARCHAR' THEN json_extract_string(j, '$.player_name') END AS player_name,
    CASE WHEN json_type(j, '$.player_slot') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.player_slot') AS INTEGER) END AS player_slot,
    CASE WHEN json_type(j, '$.team') = 'VARCHAR' THEN json_extract_string(j, '$.team') END AS team,
    CASE WHEN json_type(j, '$.result') = 'VARCHAR' THEN json_extract_string(j, '$.result') END AS result,
    CASE WHEN json_type(j, '$.hero_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.hero_id') AS INTEGER) END AS hero_id,
    CASE WHEN json_type(j, '$.hero_name') = 'VARCHAR' THEN json_extract_string(j, '$.hero_name') END AS hero_name,
    CASE WHEN json_type(j, '$.kills') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.kills') AS INTEGER) END AS kills,
    CASE WHEN json_type(j, '$.deaths') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.deaths') AS INTEGER) END AS deaths,
    CASE WHEN json_type(j, '$.assists') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.assists') AS INTEGER) END AS assists,
    CASE WHEN json_type(j, '$.kda') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.kda') AS DOUBLE) END AS kda,
    CASE WHEN json_type(j, '$.gpm') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.gpm') AS INTEGER) END AS gpm,
    CASE WHEN json_type(j, '$.xpm') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.xpm') AS INTEGER) END AS xpm,
    CASE WHEN json_type(j, '$.hero_damage') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.hero_damage') AS INTEGER) END AS hero_damage,
    CASE WHEN json_type(j, '$.hero_healing') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.hero_healing') AS INTEGER) END AS hero_healing,
    CASE WHEN json_type(j, '$.tower_damage') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.tower_damage') AS INTEGER) END AS tower_damage,
    CASE WHEN json_type(j, '$.last_hits') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.last_hits') AS INTEGER) END AS last_hits,
    CASE WHEN json_type(j, '$.denies') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.denies') AS INTEGER) END AS denies,
    CASE WHEN json_type(j, '$.level') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.level') AS INTEGER) END AS "level"
  FROM topic_json
  WHERE j IS NOT NULL
)
