"""Streaming jobs over a folder of tables, each run to completion and restarted once.

Each job reads its source table as a file stream, processes everything
available (``availableNow``), then starts again from the same checkpoint to
show that a restart resumes instead of reprocessing, and returns the final
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenaflow.operators import dashboard
from arenaflow.operators.running import PLAYER_STATISTICS, published
from arenaflow.plans.collector_jobs import hero_dim
from arenaflow.sinks.versioned import VersionedTable
from arenaflow.sinks.workspace import run_folder
from arenaflow.sources.tables import read_table
from arenaflow.streaming import landing_streams, topic_streams
from arenaflow.streaming.sources import file_version_stream, message_stream


def stream_path(tables_dir: str, name: str) -> str:
    """A path the file stream source accepts for ``<name>.parquet``, file or folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _run_twice(start, checkpoint: str) -> None:
    for _ in range(2):
        query = start(checkpoint)
        query.awaitTermination()


def stream_event_upsert(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the topic into the serving table (starting from the stored one) and return it."""
    out_root = out_root or run_folder(spark, "stream_event_upsert")
    base = read_table(spark, tables_dir, "event_index")
    _run_twice(
        lambda ck: topic_streams.start_event_upsert(
            message_stream(spark, stream_path(tables_dir, "match_log_messages")), out_root, ck, base=base
        ),
        f"{out_root}/_checkpoint",
    )
    return topic_streams.serving_table(spark, out_root)


def stream_dashboard(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the topic into the serving table, refreshing the panels per batch; return the pick panel."""
    out_root = out_root or run_folder(spark, "stream_dashboard")
    base = read_table(spark, tables_dir, "event_index")
    _run_twice(
        lambda ck: topic_streams.start_event_upsert(
            message_stream(spark, stream_path(tables_dir, "match_log_messages")), out_root, ck, base=base,
            refresh_panels=True,
        ),
        f"{out_root}/_checkpoint",
    )
    panel = topic_streams.ServingTables(spark, out_root).top20.read()
    if panel is None:
        return dashboard.hero_pick_top(base)
    return panel.select("rank", "hero_name", "pick_count")


def stream_hero_stats(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Keep hero statistics as a streaming aggregate over the topic and return the final table."""
    out_root = out_root or run_folder(spark, "stream_hero_stats")
    _run_twice(
        lambda ck: topic_streams.start_hero_stats(
            message_stream(spark, stream_path(tables_dir, "match_log_messages")), out_root, ck
        ),
        f"{out_root}/_checkpoint",
    )
    return VersionedTable(spark, f"{out_root}/hero_stats").read()


def stream_match_trends(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Keep per-match state over the topic stream and return the final summary row."""
    out_root = out_root or run_folder(spark, "stream_match_trends")
    _run_twice(
        lambda ck: topic_streams.start_match_trends(
            message_stream(spark, stream_path(tables_dir, "match_log_messages")), out_root, ck
        ),
        f"{out_root}/_checkpoint",
    )
    return VersionedTable(spark, f"{out_root}/match_trends").read()


def stream_latest_stats(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Keep hero and player statistics free of redeliveries over the topic stream and return the player table."""
    out_root = out_root or run_folder(spark, "stream_latest_stats")
    _run_twice(
        lambda ck: topic_streams.start_latest_stats(
            message_stream(spark, stream_path(tables_dir, "match_log_messages")), out_root, ck
        ),
        f"{out_root}/_checkpoint",
    )
    return published(topic_streams.LatestStatTables(spark, out_root).statistics[PLAYER_STATISTICS], PLAYER_STATISTICS)


def stream_raw_archive(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream landed file versions into the raw archive and return it."""
    out_root = out_root or run_folder(spark, "stream_raw_archive")
    _run_twice(
        lambda ck: landing_streams.start_raw_archive(
            file_version_stream(spark, stream_path(tables_dir, "match_files")), out_root, ck
        ),
        f"{out_root}/_checkpoint",
    )
    return landing_streams.archive_table(spark, out_root)


def stream_ingest(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream landed file versions through quarantine, archive, publish and upsert; return the serving table."""
    out_root = out_root or run_folder(spark, "stream_ingest")
    heroes = hero_dim(spark, tables_dir)
    _run_twice(
        lambda ck: landing_streams.start_ingest(
            file_version_stream(spark, stream_path(tables_dir, "match_files")), heroes, out_root, ck
        ),
        f"{out_root}/_checkpoint",
    )
    return landing_streams.ingested_serving(spark, out_root)
