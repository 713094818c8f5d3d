"""Streams over the event topic: serving upsert, dashboard, hero stats, match trends."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arenaflow.functions.columns import run_stamp
from arenaflow.operators import dashboard, stats
from arenaflow.operators.running import (
    HERO_STATISTICS,
    MATCH_FIELDS,
    PLAYER_STATISTICS,
    MatchTrendTables,
    add_shares,
    replace_events,
    update_match_trends,
)
from arenaflow.operators.upserts import MATCH_BLOCK, upsert_events_detailed, upsert_into
from arenaflow.schemas import EVENT_COLUMNS
from arenaflow.sinks.versioned import BlockedTable, VersionedTable
from arenaflow.sources.topic import MESSAGE_ORDER, classify_messages, event_fields

BatchHandler = Callable[[DataFrame, int], None]


def _start(stream: DataFrame, handler: BatchHandler, checkpoint: str, trigger: dict | None,
           output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def decode_stream(messages: DataFrame) -> DataFrame:
    """Classified messages: ``msg_timestamp``, partition, offset, ``_reject`` and ``_event``."""
    return classify_messages(messages.withColumnRenamed("timestamp", "msg_timestamp"))


def decoded_batch(batch: DataFrame) -> DataFrame:
    """A micro-batch as it is kept while its tables are written: message order, ``_reject`` and the 27 event columns.

    ``key`` and ``value`` are there for rejects only. The text of a decoded message is not needed again, and
    plain columns are compressed in memory where a struct is not, so a task reads back far less than it decoded.
    """
    raw = [F.when(F.col("_reject"), F.col(c)).alias(c) for c in ("key", "value")]
    return decode_stream(batch).select(*MESSAGE_ORDER, "_reject", *raw, *event_fields())


def batch_rejects(decoded: DataFrame) -> DataFrame:
    """The messages of a decoded batch that are no events, unchanged."""
    return decoded.where("_reject").select("partition", "offset", "key", "value", F.col("msg_timestamp").alias("timestamp"))


def batch_events(decoded: DataFrame) -> DataFrame:
    """The events of a decoded batch with their message order."""
    return decoded.where(~F.col("_reject")).select(*MESSAGE_ORDER, *EVENT_COLUMNS)


class ServingTables:
    """Folders of the streamed serving event table, its rejects and its panels."""

    def __init__(self, spark, root: str):
        self.root = root.rstrip("/")
        self.events = BlockedTable(spark, f"{self.root}/event_index")
        self.rejects = VersionedTable(spark, f"{self.root}/rejects")
        self.top20 = VersionedTable(spark, f"{self.root}/panel_hero_pick_top20")
        self.share = VersionedTable(spark, f"{self.root}/panel_hero_pick_share")
        self.team_result = VersionedTable(spark, f"{self.root}/panel_team_result")
        self.hero_counts = VersionedTable(spark, f"{self.root}/hero_pick_counts")
        self.pair_counts = VersionedTable(spark, f"{self.root}/team_result_counts")


def event_upsert_handler(
    tables: ServingTables, base: DataFrame | None, refresh_panels: bool = False, block_size: int = MATCH_BLOCK
) -> BatchHandler:
    """foreachBatch body: quarantine rejects, upsert events, optionally refresh the panels.

    Every write is committed as version ``batch_id``; the upsert reads the
    newest version below it, so replaying a batch gives the same table. A
    later copy wins by publish time, partition and offset, even when it
    arrived in an earlier batch, because the stored rows keep those columns.
    Panels are refreshed from running counts per hero name and per (team,
    result), updated by the rows the batch replaced and wrote, so a refresh
    never rescans the serving table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decoded_batch(batch).persist()
        try:
            tables.rejects.commit(batch_rejects(decoded), version=batch_id)
            result = upsert_events_detailed(
                spark, tables.events, batch_events(decoded), MESSAGE_ORDER, base=base, version=batch_id, block_size=block_size
            )
        finally:
            decoded.unpersist()
        if refresh_panels:
            refresh_panel_tables(tables, result, batch_id)

    return handle


def refresh_panel_tables(tables: ServingTables, result, batch_id: int) -> None:
    """Update the running panel counts with one upsert and commit the three panels."""
    before = None if result.first else result.before
    hero_prev = None if result.first else tables.hero_counts.read(before=batch_id)
    pair_prev = None if result.first else tables.pair_counts.read(before=batch_id)
    heroes = tables.hero_counts.commit(
        dashboard.apply_count_delta(hero_prev, before, result.after, dashboard.hero_pick_counts,
                                    ["hero_name"], "pick_count"),
        version=batch_id,
    )
    pairs = tables.pair_counts.commit(
        dashboard.apply_count_delta(pair_prev, before, result.after, dashboard.team_result_counts,
                                    ["team", "result"], "result_count"),
        version=batch_id,
    )
    spark = result.after.sparkSession
    top = dashboard.top_from_counts(spark.read.parquet(heroes.path))
    tables.top20.commit(top, version=batch_id)
    tables.share.commit(dashboard.hero_pick_share(top), version=batch_id)
    tables.team_result.commit(dashboard.breakdown_from_counts(spark.read.parquet(pairs.path)), version=batch_id)


def start_event_upsert(
    messages: DataFrame,
    out_root: str,
    checkpoint: str,
    base: DataFrame | None = None,
    refresh_panels: bool = False,
    trigger: dict | None = None,
    block_size: int = MATCH_BLOCK,
) -> StreamingQuery:
    """Keep the serving event table under ``out_root`` current from a message stream.

    Each micro-batch rewrites only the match-id blocks it touches.
    """
    tables = ServingTables(messages.sparkSession, out_root)
    return _start(messages, event_upsert_handler(tables, base, refresh_panels, block_size), checkpoint, trigger)


def serving_table(spark, out_root: str) -> DataFrame | None:
    """The streamed serving table under ``out_root`` (doc_id and 27 columns), or None."""
    df = ServingTables(spark, out_root).events.read()
    return None if df is None else df.select("doc_id", *EVENT_COLUMNS)


SUM_COLUMNS = (
    ["total_picks", "total_wins"]
    + [f"{p}_{m}" for m in stats.HERO_MEASURES for p in ("sum", "n")]
    + ["sum_kda_cents", "n_kda"]
)


def start_hero_stats(messages: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Hero statistics kept as a streaming aggregate of exact sums.

    Running sums per (hero_id, hero_name) live in the state store of the
    checkpoint; each batch emits the changed groups (update mode), which
    replace their rows in the sums table, and the published statistics table
    is recomputed from the sums and committed as version ``batch_id``.
    """
    spark = messages.sparkSession
    sums_table = VersionedTable(spark, f"{out_root.rstrip('/')}/hero_sums")
    stats_table = VersionedTable(spark, f"{out_root.rstrip('/')}/hero_stats")
    events = decode_stream(messages).where(~F.col("_reject")).select(*event_fields())
    sums = stats.hero_sums(events)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upd = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        v = upsert_into(batch.sparkSession, sums_table, upd, ["hero_id", "hero_name"], ["_batch"], SUM_COLUMNS,
                        version=batch_id, strategy="shuffle")
        current = batch.sparkSession.read.parquet(v.path)
        stats_table.commit(stats.finalize_hero_stats(current, run_stamp()), version=batch_id)

    return _start(sums, handle, checkpoint, trigger, output_mode="update")


def start_match_trends(
    messages: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None, block_size: int = MATCH_BLOCK
) -> StreamingQuery:
    """The match summary kept current from per-match state.

    The latest copy of each match (publish time, partition, offset) is a
    streaming ``max`` kept in the checkpoint's state store with no time limit,
    so a copy arriving days later still does not add a match. Changed matches
    replace their rows in the per-match table, of which only the match-id
    blocks they fall into are rewritten. Each block has one row of sums; the
    summary combines these rows and is committed as version ``batch_id``.
    """
    spark = messages.sparkSession
    events = decode_stream(messages).where(~F.col("_reject")).select(*MESSAGE_ORDER, *event_fields())
    latest = events.groupBy("match_id").agg(F.max(F.struct(*MESSAGE_ORDER, *MATCH_FIELDS)).alias("_m"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("match_id", "_m.*").persist()
        update_match_trends(MatchTrendTables(spark, out_root), changed, batch_id, block_size)
        changed.unpersist()

    return _start(latest, handle, checkpoint, trigger, output_mode="update")


class LatestStatTables:
    """Folders of the latest event per match and slot, of what each batch changed, and of the statistics over them."""

    def __init__(self, spark, root: str):
        root = root.rstrip("/")
        self.events = BlockedTable(spark, f"{root}/latest_events")
        self.changes = VersionedTable(spark, f"{root}/changes")
        self.rejects = VersionedTable(spark, f"{root}/rejects")
        self.statistics = {s: BlockedTable(spark, f"{root}/{s.name}") for s in (HERO_STATISTICS, PLAYER_STATISTICS)}


def start_latest_stats(
    messages: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None, block_size: int = MATCH_BLOCK
) -> StreamingQuery:
    """Hero and player statistics over the latest copy of each event, kept current from a message stream.

    Of the events of one match and slot, only the latest by publish time, partition and offset counts. When a
    later copy arrives, the share of the earlier one is taken back from whatever hero and player it counted
    for. Both tables under ``out_root`` are current after each micro-batch, and a replayed batch gives the same tables.
    """
    tables = LatestStatTables(messages.sparkSession, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decoded_batch(batch).persist()
        tables.rejects.commit(batch_rejects(decoded), version=batch_id)
        new, old = replace_events(tables.events, tables.changes, batch_events(decoded), MESSAGE_ORDER, batch_id, block_size)
        for statistic, table in tables.statistics.items():
            add_shares(table, statistic, new, old, batch_id)
        decoded.unpersist()

    return _start(messages, handle, checkpoint, trigger)
