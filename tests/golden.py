"""A hand-written set of four matches with known events and statistics.

All names, ids and numbers are made up for the tests.
"""

from datetime import datetime, timezone

from arenaflow.schemas import RAW_MATCH
from pyspark.sql import types as T

FETCHED = datetime(2026, 3, 1, 12, 0, 0, 123456, tzinfo=timezone.utc)


def player(slot, account, name, hero, kills=None, deaths=None, assists=None, gpm=None):
    return {
        "account_id": account, "personaname": name, "player_slot": slot, "hero_id": hero,
        "kills": kills, "deaths": deaths, "assists": assists, "gold_per_min": gpm,
    }


MATCHES = [
    {"match_id": 101, "duration": 1800, "radiant_win": True, "radiant_score": 30, "dire_score": 20,
     "players": [player(0, 11, "ann", 1, 10, 2, 5, 600), player(1, None, None, 2, 1, 8, 0, 300),
                 player(128, 12, "bo", 14, 3, 0, 4, 400), player(129, 13, "cy", 0)]},
    {"match_id": 102, "duration": 2401, "radiant_win": False, "radiant_score": 15, "dire_score": 40,
     "players": [player(0, 12, "bo", 1, 2, 3, 5, 450), player(128, 11, "ann", 24, 8, 4, 8, 550),
                 player(129, None, "", 2)]},
    {"match_id": 103, "duration": 901, "radiant_win": None,
     "players": [player(0, 11, "ann2", 1, 0, 1, 1, 150)]},
    {"match_id": 104, "duration": 60, "radiant_win": True, "players": []},
]

HEROES = [(1, "Mossback"), (2, "Lanternfox"), (14, "Reedling")]


def matches_df(spark):
    schema = T.StructType(list(RAW_MATCH.fields) + [T.StructField("fetched_at", T.TimestampType())])
    rows = []
    for m in MATCHES:
        players = [
            {f.name: p.get(f.name) for f in RAW_MATCH["players"].dataType.elementType.fields} for p in m["players"]
        ]
        rows.append({**{f.name: m.get(f.name) for f in RAW_MATCH.fields}, "players": players, "fetched_at": FETCHED})
    return spark.createDataFrame(rows, schema)


def heroes_df(spark):
    return spark.createDataFrame(HEROES, "hero_id INT, hero_name STRING")
