"""Jobs over the serving event table (``event_index``) and its dashboard panels."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arenaflow.functions.columns import parse_iso_instant
from arenaflow.operators import dashboard, reports
from arenaflow.operators.pick_history import PickHistory
from arenaflow.operators.upserts import MATCH_BLOCK, match_block, upsert_events
from arenaflow.plans import collector_jobs, topic_jobs
from arenaflow.schemas import EVENT_FIELDS
from arenaflow.sinks.evolving import EvolvingTable
from arenaflow.sinks.versioned import BlockedTable, VersionedTable
from arenaflow.sinks.workspace import run_folder
from arenaflow.sources import topic
from arenaflow.sources.tables import read_table, read_table_or_none, table_path

log = logging.getLogger(__name__)

SERVING = "event_index"
SERVING_TABLES = ("event_index", "hero_stats_serving")


def serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored serving event table in ``tables_dir``."""
    return read_table(spark, tables_dir, SERVING)


def event_upsert(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge decoded topic events into the serving table as a new version.

    Per document id the latest copy (publish time, partition, offset) wins
    and replaces the stored row whole; untouched rows stay.
    """
    out_root = out_root or run_folder(spark, "event_upsert")
    table = BlockedTable(spark, f"{out_root}/event_index")
    updates = topic_jobs.events(spark, tables_dir)
    return upsert_events(
        spark, table, updates, topic.MESSAGE_ORDER, base=serving(spark, tables_dir), strategy="shuffle"
    )


def conform_serving(serving_rows: DataFrame) -> DataFrame:
    """Typed serving rows: ``event_time`` parsed from the ISO text, other columns cast."""
    typed = [F.col(name).cast(dtype).alias(name) for name, dtype in EVENT_FIELDS if name != "timestamp"]
    return serving_rows.select(
        F.col("doc_id").cast("string"), parse_iso_instant("timestamp").alias("event_time"), *typed
    )


def typed_serving_ddl() -> str:
    """Column list of the typed serving table."""
    cols = ["doc_id STRING", "event_time TIMESTAMP"] + [
        f"`{n}` {t.simpleString().upper()}" for n, t in EVENT_FIELDS if n != "timestamp"
    ]
    return ", ".join(cols)


def serving_conform(
    spark: SparkSession, tables_dir: str, out_root: str | None = None, name: str = "serving_events"
) -> DataFrame:
    """Create the typed serving table ``name`` if absent, replace its rows by the conformed ones, return them."""
    out_root = out_root or run_folder(spark, "serving_conform")
    location = f"{out_root}/serving_events"
    conform_serving(serving(spark, tables_dir)).write.mode("overwrite").parquet(location)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({typed_serving_ddl()}) USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.read.schema(typed_serving_ddl()).parquet(location)


EVENT_ADDITIONS = "leaver_status INT, net_worth INT, hero_damage BIGINT"


def event_schema_change(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Give the typed event table two new columns and a wider one, then add the events of the fetched documents."""
    table = EvolvingTable(spark, out_root or run_folder(spark, "event_schema_change"))
    old = conform_serving(serving(spark, tables_dir)).drop("doc_id")
    table.change_schema(old.schema)
    table.append(old)
    table.change_schema(StructType.fromDDL(EVENT_ADDITIONS))
    events = collector_jobs.run_events(spark, tables_dir, keep=("fetched_at", "players"))
    player = F.get("players", F.col("player_pos"))
    typed = [F.col(name) for name, _ in EVENT_FIELDS if name != "timestamp"]
    table.append(events.select(
        F.col("fetched_at").alias("event_time"), *typed, player["leaver_status"].alias("leaver_status"), player["net_worth"].alias("net_worth")))
    return table.read()


def purge_blocked(table: BlockedTable, predicate, base: DataFrame | None = None, block_size: int = MATCH_BLOCK):
    """Delete the rows matching ``predicate`` from a blocked serving table.

    Only blocks holding a matching row are read and rewritten (a block left
    empty is dropped); the first purge of a table starting from ``base``
    writes it whole. Returns ``(deleted, remaining)``.
    """
    spark = table.spark
    prior = table.manifest()
    if prior is None:
        if base is None:
            return 0, 0
        rows = base.withColumn(table.block_col, match_block(size=block_size))  # keyed by doc_id
        counts = rows.agg(F.count_if(predicate).alias("d"), F.count_if(~predicate).alias("r")).first()
        table.commit_blocks(rows.where(~predicate))
        return int(counts["d"]), int(counts["r"])
    # One scan counts the matches and names the blocks holding them (a set
    # bounded by the number of blocks, not rows).
    stats = table.read_blocks(set(prior[1])).agg(
        F.count_if(predicate).alias("d"),
        F.count(F.lit(1)).alias("n"),
        F.collect_set(F.when(predicate, F.col(table.block_col))).alias("blocks"),
    ).first()
    deleted, total = int(stats["d"]), int(stats["n"])
    if deleted:
        touched = {int(b) for b in stats["blocks"]}
        table.commit_blocks(table.read_blocks(touched).where(~predicate), touched=touched)
    return deleted, total - deleted


def purge_unknown_hero(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Remove hero id 0 documents from the serving table into a new version; report counts.

    NULL hero ids stay. A second purge of the same table deletes nothing.
    """
    out_root = out_root or run_folder(spark, "purge_unknown_hero")
    table = BlockedTable(spark, f"{out_root}/event_index")
    deleted, remaining = purge_blocked(table, F.col("hero_id").eqNullSafe(0), base=serving(spark, tables_dir))
    return spark.createDataFrame([(SERVING, deleted, remaining)], "table_name STRING, deleted BIGINT, remaining BIGINT")


HERO_DOCUMENT_DDL = """doc_id STRING, timestamp TIMESTAMP, hero_id INT, hero_name STRING, total_picks BIGINT,
    total_wins BIGINT, win_rate DOUBLE, avg_kills DOUBLE, avg_deaths DOUBLE, avg_assists DOUBLE, avg_kda DOUBLE,
    avg_gpm DOUBLE, avg_xpm DOUBLE, avg_hero_damage DOUBLE, avg_duration DOUBLE"""


def store_hero_documents(table: VersionedTable, hero_rows: DataFrame) -> None:
    """Store one typed document ``hero_<hero_id>`` per row, replacing the stored one whole; create the table if absent.

    ``hero_rows`` has one row per hero id, so the table is never longer than the hero list.
    """
    if not table.exists():
        table.commit(table.spark.createDataFrame([], HERO_DOCUMENT_DDL))
    stored = table.read()
    new = hero_rows.withColumns({
        "doc_id": F.concat(F.lit("hero_"), F.col("hero_id").cast("string")), "timestamp": parse_iso_instant("timestamp")
    }).select(*stored.columns)
    table.commit(stored.join(new, "doc_id", "left_anti").unionByName(new))


def purge_hero_documents(table: VersionedTable, hero_id: int = 0) -> tuple[int, int]:
    """Delete the documents of ``hero_id`` (0: no hero); returns how many were deleted and how many remain."""
    stored = table.read()
    gone = F.col("hero_id").eqNullSafe(hero_id)
    deleted = stored.where(gone).count()
    remaining = table.commit(stored.where(~gone)).rows if deleted else stored.count()
    return deleted, remaining


def hero_stats_serving(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Store the topic's hero statistics in the typed serving table and delete those of hero 0."""
    out_root = out_root or run_folder(spark, "hero_stats_serving")
    table = VersionedTable(spark, f"{out_root}/hero_stats_serving")
    store_hero_documents(table, topic_jobs.keyed_overwrite(spark, tables_dir))
    deleted, remaining = purge_hero_documents(table)
    log.info("hero_stats_serving: %d documents deleted, %d remain", deleted, remaining)
    return table.read()


def serving_counts(
    spark: SparkSession, tables_dir: str, names: Sequence[str] = SERVING_TABLES
) -> DataFrame:
    """Rows per serving table; 0 for a table that does not exist."""
    parts = []
    for name in names:
        df = read_table_or_none(spark, table_path(tables_dir, name))
        if df is None:
            parts.append(spark.createDataFrame([(name, 0)], "table_name STRING, doc_count BIGINT"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("doc_count")).select(F.lit(name).alias("table_name"), "doc_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hero_pick_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hero pick panel: twenty names with the most documents."""
    return dashboard.hero_pick_top(serving(spark, tables_dir))


def hero_pick_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pick share panel: each top-twenty name's share of the top twenty."""
    return dashboard.hero_pick_share(dashboard.hero_pick_top(serving(spark, tables_dir)))


def team_result_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested panel: counts per team, then per result within the team."""
    return dashboard.team_result_breakdown(serving(spark, tables_dir))


def dashboard_time_range(spark: SparkSession, tables_dir: str, start: str, end: str) -> DataFrame:
    """The hero pick panel over documents stamped within ``[start, end]``."""
    return dashboard.hero_pick_top(dashboard.in_time_range(serving(spark, tables_dir), start, end))


def dashboard_history(
    spark: SparkSession, tables_dir: str, out_root: str | None = None, range_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """The hero pick panel as of every midnight over the last day, week and month, from counts stored by time."""
    history = PickHistory(spark, out_root or run_folder(spark, "dashboard_history"))
    history.change(serving(spark, tables_dir))
    return history.daily_panels(range_days)


def serving_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match: newest download, its publication and the last indexing, with the seconds between them."""
    return reports.serving_freshness(topic_jobs.events(spark, tables_dir), serving(spark, tables_dir))


def serving_vs_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match: distinct slots published and served, and which side has the match."""
    return reports.serving_vs_topic(topic_jobs.events(spark, tables_dir), serving(spark, tables_dir))
