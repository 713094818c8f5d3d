"""Upserts into versioned serving tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions.columns import doc_id
from arenaflow.operators.merge import keyed_merge
from arenaflow.schemas import EVENT_COLUMNS, KEYED_RUN_HERO_COLUMNS
from arenaflow.sinks.versioned import BlockedTable, Version, VersionedTable


def upsert_into(
    spark: SparkSession,
    table: VersionedTable,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    base: DataFrame | None = None,
    version: int | None = None,
    strategy: str = "auto",
) -> Version:
    """Merge ``updates`` into the table's current version and commit the result.

    The current version is the newest one below ``version`` (when given), or
    ``base`` when the table has none yet; base rows carry NULL order values,
    so any update replaces them. The new version never overwrites the one
    being read, and committing the same ``version`` again (a replayed
    streaming batch) supersedes the earlier attempt.
    """
    current = table.read(before=version)
    if current is None and base is not None:
        types = dict(updates.select(*order).dtypes)
        current = base.select(*keys, *columns, *[F.lit(None).cast(types[o]).alias(o) for o in order])
        strategy = "shuffle"  # leaves one row per key, also where the base repeats one
    merged = keyed_merge(current, updates, keys, order, columns, strategy=strategy)
    return table.commit(merged, version)


def with_doc_id(events: DataFrame) -> DataFrame:
    """Add the serving document id ``<match_id>_<player_slot>``."""
    return events.withColumn("doc_id", doc_id("match_id", "player_slot"))


# Match ids per serving block. Ids grow with time, so a batch of new matches
# touches the newest blocks only, plus older ones for late redeliveries.
MATCH_BLOCK = 1_000_000


def id_block(match_id: Column, size: int = MATCH_BLOCK) -> Column:
    """The range of match ids that ``match_id`` falls into; rows without one form block -1."""
    return F.coalesce(F.floor(match_id / F.lit(size)).cast("bigint"), F.lit(-1).cast("bigint"))


def match_block(doc: str = "doc_id", size: int = MATCH_BLOCK) -> Column:
    """Serving block of a document: the range of the match id that starts its id.

    The block is a function of the key alone, so every copy of a document
    lands in the same block even where a stored row lost its ``match_id``.
    Ids without a numeric match part (``None_3``, random ids) form block -1.
    """
    return id_block(F.regexp_extract(F.col(doc), r"^([0-9]+)_", 1).try_cast("bigint"), size)


def upsert_matches(
    table: BlockedTable,
    updates: DataFrame,
    order: Sequence[str],
    columns: Sequence[str],
    version: int | None = None,
    block_size: int = MATCH_BLOCK,
) -> Version:
    """Upsert one row per match id (NULL is a value), reading and rewriting only the match-id blocks touched.

    Per match the row greatest by ``order`` wins, stored or new. The numbers of the touched blocks are
    collected; there is one per range of ids. ``updates`` is read more than once, so persist a costly one.
    """
    updates = updates.withColumn(table.block_col, id_block(F.col("match_id"), block_size))
    current = None
    if table.manifest(version) is not None:
        touched = {int(r[0]) for r in updates.select(table.block_col).distinct().collect()}
        current = table.read_blocks(touched, before=version)
    merged = keyed_merge(current, updates, ["match_id"], order, [*columns, table.block_col])
    return table.commit_blocks(merged, version)


@dataclass
class EventUpsert:
    """An event upsert's result: the whole table and the touched part before and after."""

    serving: DataFrame
    before: DataFrame | None
    after: DataFrame
    first: bool


def upsert_events_detailed(
    spark: SparkSession,
    table: BlockedTable,
    updates: DataFrame,
    order: Sequence[str],
    base: DataFrame | None = None,
    version: int | None = None,
    strategy: str = "auto",
    block_size: int = MATCH_BLOCK,
) -> EventUpsert:
    """Upsert events by serving document id, only in the match-id blocks touched.

    Only the blocks the updates touch are read, merged and rewritten; the
    first commit writes ``base`` (the table's starting rows) whole. The
    touched block numbers are collected to the driver; there is one per id
    range, not per row. ``before`` holds the touched blocks' stored rows (the
    base on a first commit) and ``after`` the same blocks once merged.
    """
    cols = ["doc_id", *EVENT_COLUMNS]
    upd = with_doc_id(updates).withColumn(table.block_col, match_block(size=block_size))
    prior = table.manifest(version)
    if prior is None:
        current, strategy = None, "shuffle"  # leaves one row per id, also where the base repeats one
        if base is not None:
            types = dict(upd.select(*order).dtypes)
            current = base.select(*cols, *[F.lit(None).cast(types[o]).alias(o) for o in order]).withColumn(
                table.block_col, match_block(size=block_size)
            )
    else:
        touched = {int(r[0]) for r in upd.select(table.block_col).distinct().collect()}
        current = table.read_blocks(touched, before=version)
    merged = keyed_merge(current, upd, ["doc_id"], order, [*EVENT_COLUMNS, table.block_col], strategy=strategy)
    written = table.commit_blocks(merged, version)
    empty = spark.createDataFrame([], merged.select(*cols).schema)
    stored = table.read()
    serving = empty if stored is None else stored.select(*cols)
    if prior is None:
        after = serving
    else:
        touched_after = table.read_blocks(set(written.blocks))
        after = empty if touched_after is None else touched_after.select(*cols)
    before = None if current is None else current.select(*cols)
    return EventUpsert(serving, before, after, prior is None)


def upsert_events(
    spark: SparkSession,
    table: BlockedTable,
    updates: DataFrame,
    order: Sequence[str],
    base: DataFrame | None = None,
    version: int | None = None,
    strategy: str = "auto",
    block_size: int = MATCH_BLOCK,
) -> DataFrame:
    """Upsert events by serving document id; returns ``doc_id`` and the 27 columns."""
    return upsert_events_detailed(spark, table, updates, order, base, version, strategy, block_size).serving


def run_stats_upsert(spark: SparkSession, root: str, run_stats: DataFrame, version: int | None = None) -> DataFrame:
    """Upsert one run's hero statistics by hero id; a hero in the run is replaced, others stay.

    Within the run the later row in its order (fewer picks, then greater
    name) wins for a repeated hero id; a newer run always beats stored rows. ``version``
    numbers the run; by default it follows the last one.
    """
    table = VersionedTable(spark, root)
    cur = table.current()
    run_no = version if version is not None else 0 if cur is None else cur.version + 1
    updates = (
        run_stats.where(F.col("hero_id").isNotNull())
        .withColumn("_run", F.lit(run_no).cast("bigint"))
        .withColumn("_neg_picks", -F.col("total_picks"))
        .withColumn("_name", F.col("hero_name"))
    )
    rest = [c for c in KEYED_RUN_HERO_COLUMNS if c != "hero_id"]
    # Hero tables are bounded by the hero list, so one small aggregation merges them.
    v = upsert_into(spark, table, updates, ["hero_id"], ["_run", "_neg_picks", "_name"], rest, version=run_no,
                    strategy="shuffle")
    return spark.read.parquet(v.path).select(*KEYED_RUN_HERO_COLUMNS)
