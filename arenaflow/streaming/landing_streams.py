"""Streams over landed match files: raw archive and full ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arenaflow.operators.events import player_events
from arenaflow.operators.upserts import MATCH_BLOCK, upsert_events, upsert_matches
from arenaflow.plans.collector_jobs import ARCHIVE_DDL, latest_archive
from arenaflow.sources.topic import encode_messages
from arenaflow.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from arenaflow.sinks.versioned import BlockedTable, VersionedTable
from arenaflow.sources.matches import parse_landing
from arenaflow.streaming.topic_streams import _start

ARCHIVE_ORDER = ["archived_at", "path"]
INGEST_ORDER = ["modified_at", "path", "player_pos"]


class LandingTables:
    """Folders of the ingest stream's archive, quarantine, messages and serving table."""

    def __init__(self, spark, root: str):
        self.root = root.rstrip("/")
        self.archive = BlockedTable(spark, f"{self.root}/raw_archive")
        self.quarantine = VersionedTable(spark, f"{self.root}/quarantine")
        self.topic = VersionedTable(spark, f"{self.root}/match_log_messages")
        self.events = BlockedTable(spark, f"{self.root}/event_index")


def _archive_batch(tables: LandingTables, batch: DataFrame, batch_id: int, block_size: int = MATCH_BLOCK) -> None:
    latest = latest_archive(batch).persist()
    upsert_matches(tables.archive, latest, ARCHIVE_ORDER, ["raw"], batch_id, block_size)
    latest.unpersist()


def start_raw_archive(
    files: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None, block_size: int = MATCH_BLOCK
) -> StreamingQuery:
    """Keep the latest raw text per match id from a stream of file versions.

    Each micro-batch rewrites only the match-id blocks it touches.

    A version carrying an older ``modified_at`` than the stored one does not
    replace it, whatever order the versions arrive in.
    """
    tables = LandingTables(files.sparkSession, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _archive_batch(tables, batch, batch_id, block_size)

    return _start(files, handle, checkpoint, trigger)


def archive_table(spark, out_root: str) -> DataFrame:
    """The streamed raw archive under ``out_root``; no rows while nothing is archived."""
    df = LandingTables(spark, out_root).archive.read()
    return spark.createDataFrame([], ARCHIVE_DDL) if df is None else df.select("match_id", "raw", "archived_at")


def start_ingest(
    files: DataFrame,
    heroes: DataFrame,
    out_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    block_size: int = MATCH_BLOCK,
) -> StreamingQuery:
    """Ingest landed file versions: quarantine, archive, publish and upsert per batch.

    Each version is parsed as one match document; versions that are not a
    JSON object are quarantined. Events follow the player-event rules with
    the file's ``modified_at`` as their stamp, are published once as keyed
    JSON messages (the batch's messages are committed as version
    ``batch_id``), and are upserted into the serving table where the newest
    version wins (``modified_at``, then path, then the later players element).
    """
    tables = LandingTables(files.sparkSession, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_landing(batch).persist()
        events = None
        try:
            tables.quarantine.commit(
                parsed.where(~F.col("is_document")).select("path", "modified_at", "content"), version=batch_id
            )
            _archive_batch(tables, parsed.select("path", "modified_at", "content"), batch_id, block_size)
            docs = parsed.where("is_document").select("path", "modified_at", "doc.*")
            events = player_events(docs, heroes, "modified_at", keep=("modified_at", "path")).persist()
            tables.topic.commit(encode_messages(events), version=batch_id)
            upsert_events(spark, tables.events, events, INGEST_ORDER, version=batch_id, block_size=block_size)
        finally:
            if events is not None:
                events.unpersist()
            parsed.unpersist()

    return _start(files, handle, checkpoint, trigger)


def ingested_serving(spark, out_root: str) -> DataFrame:
    """The serving table built by the ingest stream under ``out_root``; no rows while nothing is ingested."""
    df = LandingTables(spark, out_root).events.read()
    if df is None:
        df = spark.createDataFrame([], EVENT_SCHEMA).withColumn("doc_id", F.lit(None).cast("string"))
    return df.select("doc_id", *EVENT_COLUMNS)
