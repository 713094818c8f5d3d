"""The run's hero statistics as one JSON array document, and its reload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.operators.latest import latest_by
from arenaflow.schemas import KEYED_RUN_HERO_COLUMNS, RUN_HERO_STATS_COLUMNS, RUN_HERO_STATS_SCHEMA


def snapshot_json(run_stats: DataFrame) -> DataFrame:
    """One row, ``snapshot``: a JSON array of the statistics, most picked first.

    Order: total_picks descending, then hero_id and hero_name ascending (NULL
    last). The array holds one object per hero group, so its size is bounded
    by the hero list, not by the events. No rows give ``[]``.
    """
    item = F.struct(
        (-F.col("total_picks")).alias("_k1"),
        F.col("hero_id").isNull().alias("_k2"),
        F.col("hero_id").alias("_k3"),
        F.col("hero_name").isNull().alias("_k4"),
        F.col("hero_name").alias("_k5"),
        F.struct(*RUN_HERO_STATS_COLUMNS).alias("_v"),
    )
    ordered = F.transform(F.sort_array(F.collect_list(item)), lambda s: s["_v"])
    return run_stats.agg(F.to_json(ordered, {"ignoreNullFields": "false"}).alias("snapshot"))


def reload_snapshot(snapshot: DataFrame) -> DataFrame:
    """Load snapshot arrays into a table keyed by hero id; later elements win.

    Elements with a NULL hero id are not loaded.
    """
    arr = F.from_json(F.col("snapshot"), T.ArrayType(RUN_HERO_STATS_SCHEMA))
    elems = snapshot.select(F.posexplode(arr).alias("_pos", "s")).select("_pos", "s.*")
    rest = [c for c in KEYED_RUN_HERO_COLUMNS if c != "hero_id"]
    latest = latest_by(elems.where(F.col("hero_id").isNotNull()), ["hero_id"], ["_pos"], rest)
    return latest.select(*KEYED_RUN_HERO_COLUMNS)
