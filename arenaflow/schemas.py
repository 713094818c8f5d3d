"""Declared schemas. Nothing in the library infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 columns of a player event, in their published order.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("timestamp", T.StringType()),
    ("event_type", T.StringType()),
    ("match_id", T.LongType()),
    ("duration", T.IntegerType()),
    ("game_mode", T.IntegerType()),
    ("radiant_score", T.IntegerType()),
    ("dire_score", T.IntegerType()),
    ("radiant_win", T.BooleanType()),
    ("account_id", T.LongType()),
    ("player_name", T.StringType()),
    ("player_slot", T.IntegerType()),
    ("team", T.StringType()),
    ("result", T.StringType()),
    ("hero_id", T.IntegerType()),
    ("hero_name", T.StringType()),
    ("kills", T.IntegerType()),
    ("deaths", T.IntegerType()),
    ("assists", T.IntegerType()),
    ("kda", T.DoubleType()),
    ("gpm", T.IntegerType()),
    ("xpm", T.IntegerType()),
    ("hero_damage", T.IntegerType()),
    ("hero_healing", T.IntegerType()),
    ("tower_damage", T.IntegerType()),
    ("last_hits", T.IntegerType()),
    ("denies", T.IntegerType()),
    ("level", T.IntegerType()),
]
EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Player stats copied from a raw player element into the event, raw name -> event name.
PLAYER_STATS: list[tuple[str, str]] = [
    ("kills", "kills"),
    ("deaths", "deaths"),
    ("assists", "assists"),
    ("gold_per_min", "gpm"),
    ("xp_per_min", "xpm"),
    ("hero_damage", "hero_damage"),
    ("hero_healing", "hero_healing"),
    ("tower_damage", "tower_damage"),
    ("last_hits", "last_hits"),
    ("denies", "denies"),
    ("level", "level"),
]

RAW_PLAYER = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("personaname", T.StringType()),
        T.StructField("player_slot", T.IntegerType()),
        T.StructField("hero_id", T.IntegerType()),
    ]
    + [T.StructField(raw, T.IntegerType()) for raw, _ in PLAYER_STATS]
)

# The fields of a fetched match document that the jobs read; other keys are ignored.
RAW_MATCH = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("start_time", T.LongType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("game_mode", T.IntegerType()),
        T.StructField("radiant_win", T.BooleanType()),
        T.StructField("radiant_score", T.IntegerType()),
        T.StructField("dire_score", T.IntegerType()),
        T.StructField("players", T.ArrayType(RAW_PLAYER)),
    ]
)

# Columns of a keyed message as a Kafka source or sink presents them.
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

# Batch hero statistics (16 columns).
HERO_STATS_COLUMNS = [
    "hero_id", "hero_name", "total_picks", "total_wins",
    "avg_kills", "avg_deaths", "avg_assists", "avg_kda", "avg_gpm", "avg_xpm",
    "avg_hero_damage", "avg_tower_damage", "avg_last_hits", "avg_duration",
    "win_rate", "timestamp",
]

# Per-run hero statistics of the collector (14 columns), in snapshot order.
RUN_HERO_STATS_FIELDS: list[tuple[str, T.DataType]] = [
    ("timestamp", T.StringType()),
    ("hero_id", T.IntegerType()),
    ("hero_name", T.StringType()),
    ("total_picks", T.LongType()),
    ("total_wins", T.LongType()),
    ("win_rate", T.DoubleType()),
    ("avg_kills", T.DoubleType()),
    ("avg_deaths", T.DoubleType()),
    ("avg_assists", T.DoubleType()),
    ("avg_kda", T.DoubleType()),
    ("avg_gpm", T.DoubleType()),
    ("avg_xpm", T.DoubleType()),
    ("avg_hero_damage", T.DoubleType()),
    ("avg_duration", T.DoubleType()),
]
RUN_HERO_STATS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RUN_HERO_STATS_FIELDS])
RUN_HERO_STATS_COLUMNS = [n for n, _ in RUN_HERO_STATS_FIELDS]
# Column order of the keyed run hero table.
KEYED_RUN_HERO_COLUMNS = [
    "hero_id", "hero_name", "total_picks", "total_wins", "win_rate",
    "avg_kills", "avg_deaths", "avg_assists", "avg_kda", "avg_gpm", "avg_xpm",
    "avg_hero_damage", "avg_duration", "timestamp",
]

PLAYER_PERFORMANCE_COLUMNS = [
    "account_id", "player_name", "games_played", "wins",
    "avg_kills", "avg_deaths", "avg_assists", "avg_kda", "avg_gpm", "avg_xpm",
    "total_kills", "total_deaths", "total_assists", "win_rate",
]

MATCH_TRENDS_COLUMNS = [
    "total_matches", "avg_duration_seconds", "radiant_wins", "dire_wins",
    "avg_radiant_score", "avg_dire_score", "longest_match", "shortest_match",
]
