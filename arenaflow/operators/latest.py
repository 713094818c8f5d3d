"""Latest row per key, as an aggregate rather than a window.

``max(struct(order..., payload))`` is algebraic, so Spark aggregates it
partially on the map side: a hot key (the shared private account, the NULL
match id of broken events) collapses to one row per task before the
shuffle instead of landing whole in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
    pick: str = "max",
) -> DataFrame:
    """One row per distinct ``keys`` (NULL is a value): the row greatest by ``order``.

    ``order`` columns compare left to right; NULL sorts below any value, so
    a row with an order value beats one without. Rows equal in ``order`` are
    resolved by the payload itself, which makes the choice deterministic.
    Returns ``keys`` followed by ``payload`` (default: every other column).
    ``pick="min"`` keeps the smallest row instead.
    """
    keys = list(keys)
    payload = list(payload) if payload is not None else [c for c in df.columns if c not in keys]
    ordered = F.struct(
        *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in payload]).alias("_v"),
    )
    chooser = F.max if pick == "max" else F.min
    agg = df.groupBy(*keys).agg(chooser(ordered).alias("_m"))
    return agg.select(*keys, *[F.col(f"_m._v.{c}").alias(c) for c in payload])
