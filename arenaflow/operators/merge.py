"""Keyed merge (upsert): the latest row per key replaces the stored row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.operators.latest import latest_by
from arenaflow.sinks.workspace import shared_root

# Update key sets up to this many rows are broadcast, so the stored table is
# filtered in place instead of being shuffled. Keys are short strings or
# numbers, so the bound keeps the broadcast to a few tens of megabytes.
MERGE_BROADCAST_ROWS = 500_000


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds)


def keyed_merge(
    current: DataFrame | None,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    broadcast_rows: int = MERGE_BROADCAST_ROWS,
    strategy: str = "auto",
) -> DataFrame:
    """Merge ``updates`` into ``current`` on ``keys`` (NULL equals NULL).

    Per key the row greatest by ``order`` wins, stored or new; stored rows
    whose order columns are NULL lose to any update. Returns ``keys``,
    ``columns`` and ``order``. Stored keys must be unique unless ``strategy="shuffle"``,
    which also leaves one row of each; tables start with that. Applying the same updates twice gives the same
    table.

    ``strategy="auto"`` writes the deduplicated updates to the checkpoint
    folder and counts their keys: when they are few they are broadcast, so
    untouched stored rows pass through a broadcast anti join without a
    shuffle and only touched rows are re-aggregated (the streaming case: a
    small batch against a large table). Otherwise, or with
    ``strategy="shuffle"`` (updates known to be large, such as a whole topic),
    stored and new rows meet in one aggregation: a single shuffle, no
    materialisation.
    """
    keys, order, columns = list(keys), list(order), list(columns)
    cols = keys + columns + order
    if current is None:
        return latest_by(updates.select(*cols), keys, order, columns + order).select(*cols)
    cur = current.select(*cols)
    if strategy == "shuffle":
        # One aggregation deduplicates the updates and merges them with the
        # stored rows; partial aggregation collapses repeated keys map-side.
        return latest_by(cur.unionByName(updates.select(*cols)), keys, order, columns + order).select(*cols)
    shared_root(updates.sparkSession)  # where the checkpoint goes
    upd = latest_by(updates.select(*cols), keys, order, columns + order).checkpoint()
    if upd.limit(broadcast_rows + 1).count() > broadcast_rows:
        return latest_by(cur.unionByName(upd), keys, order, columns + order).select(*cols)
    keyset = F.broadcast(upd.select(*keys).alias("_k"))
    c = cur.alias("_c")
    cond = _key_match(c, keyset, keys)
    untouched = c.join(keyset, cond, "left_anti")
    touched = c.join(keyset, cond, "left_semi")
    merged = latest_by(touched.unionByName(upd), keys, order, columns + order)
    return untouched.select(*cols).unionByName(merged.select(*cols))
