"""The collector: fetched match documents into archive, log, topic, serving tables and hero statistics, run after run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions.columns import doc_id, run_stamp
from arenaflow.functions.text import log_line
from arenaflow.operators import stats
from arenaflow.operators.events import events_only, player_events
from arenaflow.operators.snapshot import snapshot_json
from arenaflow.operators.upserts import run_stats_upsert, upsert_events, upsert_matches
from arenaflow.sinks.versioned import BlockedTable, VersionedTable
from arenaflow.sources.topic import encode_messages

SUMMARY_COLUMNS = ["matches_collected", "matches_with_events", "events_sent", "hero_groups"]
CHANGE_COLUMNS = ["matches_collected", "events_sent", "documents_added", "documents_replaced", "documents_total", "heroes_total", "messages_total"]
REPORT_COLUMNS = list(dict.fromkeys([*SUMMARY_COLUMNS, *CHANGE_COLUMNS]))


class CollectorTables:
    """The tables under ``root`` that all runs share; a run writes its own number as their version.

    ``archive`` has the latest raw document per match, ``serving`` the latest event per match and slot, and ``heroes`` the
    latest statistics per hero. ``events``, ``log_lines`` and ``messages`` grow by each run's rows, ``snapshot`` is the
    last run's statistics as JSON, and ``runs`` has one row per finished run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.archive = BlockedTable(spark, f"{self.root}/raw_archive")
        self.events = VersionedTable(spark, f"{self.root}/player_events")
        self.log_lines = VersionedTable(spark, f"{self.root}/log_lines", "text")
        self.messages = VersionedTable(spark, f"{self.root}/match_log_messages")
        self.serving = BlockedTable(spark, f"{self.root}/event_index")
        self.heroes = VersionedTable(spark, f"{self.root}/hero_stats")
        self.snapshot = VersionedTable(spark, f"{self.root}/hero_snapshot", "text")
        self.runs = VersionedTable(spark, f"{self.root}/runs")

    def report(self) -> DataFrame:
        """One row per finished run: its name, what it read and what it changed."""
        stored = self.runs.read_all()
        empty = "run STRING, " + ", ".join(f"{c} BIGINT" for c in REPORT_COLUMNS)
        return self.runs.spark.createDataFrame([], empty) if stored is None else stored


def _rows(df: DataFrame | None) -> int:
    return 0 if df is None else df.count()


def archived(docs: DataFrame) -> DataFrame:
    """Every document as its JSON text, before any filter."""
    raw = F.to_json(F.struct(*docs.columns), {"ignoreNullFields": "false"})
    return docs.select("match_id", raw.alias("raw"), F.col("fetched_at").alias("archived_at"))


def run_collector(
    spark: SparkSession,
    docs: DataFrame,
    heroes: DataFrame,
    serving_base: DataFrame | None,
    out_root: str,
    stamp: str | None = None,
    publish: Callable[[DataFrame], object] | None = None,
    run: str | None = None,
) -> DataFrame:
    """One collector run over fetched documents ``docs``, into the ``CollectorTables`` under ``out_root``.

    Keeps the latest raw document per match id, derives player events (once,
    written as a table that every later step reads), writes one log line per
    event, publishes one keyed JSON message per event, upserts the events into
    the serving table by ``<match_id>_<player_slot>`` (latest download wins,
    then the later players element), computes the run's hero statistics,
    upserts them by hero id and writes the snapshot array. Returns one summary
    row. With no document nothing is published or upserted and the snapshot
    is ``[]``. ``serving_base`` is what the serving table starts with before the first run.

    A later run goes on from what earlier ones left. One that failed is repeated under the same number, so its
    writes replace those of the first attempt. A finished run is not repeated if it has the name ``run``.

    ``publish`` is called with the events to send them to a topic, such as
    ``publish_events`` with a Kafka broker; it may be called again for a run that failed later. By default the
    messages are written to the ``messages`` table.
    """
    tables = CollectorTables(spark, out_root)
    finished = tables.report().where(F.col("run") == run)
    if run is not None and not finished.isEmpty():
        return finished.select(*SUMMARY_COLUMNS)
    last = tables.runs.current()
    number = 0 if last is None else last.version + 1
    report = dict.fromkeys(REPORT_COLUMNS, 0)
    if docs.isEmpty():
        tables.snapshot.commit(spark.createDataFrame([("[]",)], "value STRING").coalesce(1), number)
        return spark.createDataFrame([tuple(report[c] for c in SUMMARY_COLUMNS)], ", ".join(f"{c} BIGINT" for c in SUMMARY_COLUMNS))

    raw = archived(docs).persist()
    upsert_matches(tables.archive, raw, ["archived_at"], ["raw"], number)
    raw.unpersist()
    sent = tables.events.commit(player_events(docs, heroes, "fetched_at", keep=("fetched_at",)), number)
    events = spark.read.parquet(sent.path)
    tables.log_lines.commit(events.select(log_line().alias("line")), number)
    if publish:
        publish(events)
    else:
        tables.messages.commit(encode_messages(events), number)

    before = _rows(serving_base if tables.serving.manifest(number) is None else tables.serving.read(before=number))
    after = upsert_events(spark, tables.serving, events, ["fetched_at", "player_pos"], base=serving_base, version=number).count()
    hero_rows = stats.hero_stats_run(events_only(events), stamp or run_stamp()).persist()
    report["heroes_total"] = run_stats_upsert(spark, tables.heroes.root, hero_rows, number).count()
    tables.snapshot.commit(snapshot_json(hero_rows).coalesce(1), number)

    has_event = F.exists("players", lambda p: F.coalesce(p["hero_id"], F.lit(0)) != 0)
    collected = docs.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.coalesce(has_event, F.lit(False))).alias("with_events")).first()
    documents = events.select(doc_id("match_id", "player_slot")).distinct().count()
    report |= {
        "matches_collected": collected["all"], "matches_with_events": collected["with_events"], "events_sent": sent.rows, "hero_groups": hero_rows.count(),
        "documents_added": after - before, "documents_replaced": documents - (after - before), "documents_total": after,
        "messages_total": _rows(tables.messages.read_all()),
    }
    hero_rows.unpersist()
    row = spark.createDataFrame([(run, *report.values())], "run STRING, " + ", ".join(f"{c} BIGINT" for c in report)).coalesce(1)
    return spark.read.parquet(tables.runs.commit(row, number).path).select(*SUMMARY_COLUMNS)
