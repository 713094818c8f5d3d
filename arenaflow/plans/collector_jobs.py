"""Jobs over fetched match documents: events, text, messages, archive and run statistics."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions.columns import run_stamp, utc_date
from arenaflow.functions.text import log_line, report_line
from arenaflow.operators import hero_names, reports, stats
from arenaflow.operators.events import events_only, player_events as derive_events
from arenaflow.operators.latest import latest_by
from arenaflow.operators.snapshot import reload_snapshot, snapshot_json
from arenaflow.operators.upserts import run_stats_upsert
from arenaflow.plans import topic_jobs
from arenaflow.plans.batch_job import keyed_hero_stats, run_batch_job
from arenaflow.plans.collector import CHANGE_COLUMNS, CollectorTables, run_collector
from arenaflow.schemas import EVENT_COLUMNS
from arenaflow.sinks.external import TOPIC_COLUMNS, append_to_topic, write_keyed
from arenaflow.sinks.versioned import VersionedTable
from arenaflow.sinks.workspace import run_folder
from arenaflow.sources import heroes as hero_source
from arenaflow.sources import topic
from arenaflow.sources.topic import encode_messages
from arenaflow.sources.tables import read_table, read_table_or_none, table_path

ARCHIVE_DDL = "match_id BIGINT, raw STRING, archived_at TIMESTAMP"
_JSON_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetched match documents stored in ``tables_dir``."""
    return read_table(spark, tables_dir, "match_details")


def hero_dim(spark: SparkSession, tables_dir: str, fallback: Iterable[tuple[int, str]] = ()) -> DataFrame:
    """The hero dimension from the stored catalog, or ``fallback`` when it is missing or empty."""
    return hero_source.load_hero_dimension(spark, table_path(tables_dir, "hero_catalog"), fallback)


def run_events(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Player events of every fetched document, stamped with its download time."""
    return derive_events(details(spark, tables_dir), hero_dim(spark, tables_dir), "fetched_at", keep=keep)


def player_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 27-column event per picked hero in every fetched document."""
    return events_only(run_events(spark, tables_dir))


def hero_dimension(
    spark: SparkSession, tables_dir: str, fallback: Iterable[tuple[int, str]] = ()
) -> DataFrame:
    """The hero id -> name dimension; ``fallback`` is used whole when the catalog is missing or empty."""
    return hero_dim(spark, tables_dir, fallback)


def hero_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picked hero ids with their name, a catalog flag and their pick count."""
    players = details(spark, tables_dir).select(F.explode("players").alias("p")).select("p.hero_id")
    return reports.hero_lookup(players, hero_dim(spark, tables_dir))


def hero_name_at_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every picked hero with its name when the match began, as the topic's events had it, and its current name."""
    periods = hero_names.name_periods(topic_jobs.events(spark, tables_dir))
    return hero_names.names_at_match(details(spark, tables_dir), hero_dim(spark, tables_dir), periods)


def hero_stats_run(spark: SparkSession, tables_dir: str, stamp: str | None = None) -> DataFrame:
    """The collector's hero statistics over all fetched documents, rounded Python-style."""
    return stats.hero_stats_run(player_events(spark, tables_dir), stamp or run_stamp())


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pipe-separated log line of every player event."""
    return player_events(spark, tables_dir).select(log_line().alias("line"))


def topic_encode(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Encode player events as messages and append them to a keyed message table."""
    out_path = out_path or f"{run_folder(spark, 'topic_encode')}/match_log_messages"
    encode_messages(player_events(spark, tables_dir)).write.mode("append").parquet(out_path)
    return spark.read.parquet(out_path)


def topic_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode player events as messages and decode them again."""
    msgs = encode_messages(player_events(spark, tables_dir))
    return topic.decoded_events(msgs, keep=()).select(*EVENT_COLUMNS)


def event_document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving document ids of the player events, with copies and latest stamp."""
    return reports.document_ids(player_events(spark, tables_dir))


def hero_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-ten report lines of the run's hero statistics."""
    return stats.top_by_picks(hero_stats_run(spark, tables_dir), 10).select("rank", report_line().alias("line"))


def latest_archive(files: DataFrame) -> DataFrame:
    """Latest raw text per integer match id: greatest modified_at, then greater path.

    Returns ``match_id, raw, archived_at, path``.
    """
    from arenaflow.sources.matches import archive_candidates

    best = latest_by(
        archive_candidates(files), ["match_id"], ["modified_at", "path"], ["content", "modified_at", "path"]
    )
    return best.select("match_id", F.col("content").alias("raw"), F.col("modified_at").alias("archived_at"), "path")


def write_archive(spark: SparkSession, archive: DataFrame, path: str) -> DataFrame:
    """Write the archive as JSON Lines, one text record per match, and read it back."""
    archive.write.mode("errorifexists").option("timestampFormat", _JSON_TS).json(path)
    return spark.read.schema(ARCHIVE_DDL).option("timestampFormat", _JSON_TS).json(path)


def raw_archive(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the latest raw text per match id as JSON Lines and return the archive."""
    out_path = out_path or f"{run_folder(spark, 'raw_archive')}/archive"
    archive = latest_archive(read_table(spark, tables_dir, "match_files")).drop("path")
    return write_archive(spark, archive, out_path)


def match_batch_select(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` match ids of every listing poll."""
    return reports.batch_select(read_table(spark, tables_dir, "match_listing"), n)


def collection_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed match ids marked collected or failed, with listing and fetch counts."""
    return reports.collection_status(read_table(spark, tables_dir, "match_listing"), details(spark, tables_dir))


def event_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of the collector's events and the decoded topic events, every copy kept."""
    collector = player_events(spark, tables_dir).select(F.lit("collector").alias("source"), *EVENT_COLUMNS)
    published = topic_jobs.events(spark, tables_dir).select(F.lit("topic").alias("source"), *EVENT_COLUMNS)
    return collector.unionByName(published)


def hero_snapshot(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The run's hero statistics as one JSON array, written as a single text document."""
    out_path = out_path or f"{run_folder(spark, 'hero_snapshot')}/hero_stats.json"
    snap = snapshot_json(hero_stats_run(spark, tables_dir))
    snap.coalesce(1).write.mode("errorifexists").text(out_path)
    return spark.read.text(out_path, wholetext=True).select(F.col("value").alias("snapshot"))


def hero_snapshot_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the snapshot, read it back and load it into an empty keyed table."""
    return reload_snapshot(hero_snapshot(spark, tables_dir))


RUN_SPLIT = "2026-04-01T00:00:00Z"


def hero_stats_upsert(spark: SparkSession, tables_dir: str, split_at: str = RUN_SPLIT) -> DataFrame:
    """Store run A's hero statistics, then upsert run B's by hero id.

    Run A is the documents fetched before ``split_at``, run B the rest; the
    merged table is committed as a new version of the keyed hero table.
    """
    docs = details(spark, tables_dir)
    split = F.try_to_timestamp(F.lit(split_at), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    heroes = hero_dim(spark, tables_dir)
    stamp = run_stamp()
    run_a = stats.hero_stats_run(
        events_only(derive_events(docs.where(F.col("fetched_at") < split), heroes, "fetched_at")), stamp
    )
    run_b = stats.hero_stats_run(
        events_only(derive_events(docs.where(~(F.col("fetched_at") < split)), heroes, "fetched_at")), stamp
    )
    root = f"{run_folder(spark, 'hero_stats_upsert')}/hero_stats"
    run_stats_upsert(spark, root, run_a)
    return run_stats_upsert(spark, root, run_b)


def collector_run(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the collector over every fetched document, starting from the stored serving table."""
    out_root = out_root or run_folder(spark, "collector_run")
    return run_collector(
        spark,
        details(spark, tables_dir),
        hero_dim(spark, tables_dir),
        read_table(spark, tables_dir, "event_index"),
        out_root,
    )


def collector_runs(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the collector once for each month of downloads, into the same tables; what each run changed.

    The months are collected; there is one row for each.
    """
    tables = CollectorTables(spark, out_root or run_folder(spark, "collector_runs"))
    docs, heroes = details(spark, tables_dir), hero_dim(spark, tables_dir)
    month = F.trunc(utc_date("fetched_at"), "month")
    months = sorted(r[0] for r in docs.where("fetched_at is not null").select(month).distinct().collect())
    for start in months:
        run_collector(spark, docs.where(month == F.lit(start)), heroes, read_table(spark, tables_dir, "event_index"), tables.root, run=start.isoformat())
    return tables.report().select(F.col("run").cast("date").alias("run_month"), *CHANGE_COLUMNS)


def full_run(
    spark: SparkSession, tables_dir: str, out_root: str | None = None, topic_name: str = "match-logs", index_name: str = "hero-stats"
) -> DataFrame:
    """Collect matches, publish their events, process the enlarged topic and return the hero statistics index.

    Under ``out_root``, ``collector`` holds the outputs of the collector, ``topics/<topic_name>`` the new
    messages, ``warehouse`` the tables of the batch job with the undecodable messages beside them, and
    ``indexes/<index_name>`` one document per hero id. Nothing is deduplicated: old and new messages all count.
    """
    root = out_root or run_folder(spark, "full_run")
    earlier, published = topic_jobs.messages(spark, tables_dir).select(*TOPIC_COLUMNS), f"{root}/topics/{topic_name}"
    before = read_table_or_none(spark, published)
    last = (earlier if before is None else earlier.unionByName(before)).agg(F.max("offset")).first()[0]
    run_collector(
        spark, details(spark, tables_dir), hero_dim(spark, tables_dir), read_table(spark, tables_dir, "event_index"),
        f"{root}/collector",
        publish=partial(append_to_topic, path=published, topic=topic_name, first_offset=0 if last is None else last + 1),
    )
    new = read_table_or_none(spark, published)
    index = VersionedTable(spark, f"{root}/indexes/{index_name}")
    result = run_batch_job(
        spark, earlier if new is None else earlier.unionByName(new), f"{root}/warehouse",
        index=partial(write_keyed, key="hero_id", table=index),
    )
    if not result.paths:
        return keyed_hero_stats(stats.hero_stats(topic.decoded_events(earlier), run_stamp()))
    return index.read()


def raw_landing_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file version decoded into the raw match fields.

    One row per version: its path and modification time, ``is_document``
    (the content is one JSON object) and the match fields the jobs read; a
    field that is absent or of the wrong JSON type is NULL. Rejected versions
    keep their row with NULL fields, so the scan accounts for every version.
    """
    from arenaflow.sources.matches import parse_landing

    parsed = parse_landing(read_table(spark, tables_dir, "match_files"))
    doc = [F.when(F.col("is_document"), F.col(f"doc.{f}")).alias(f) for f in parsed.schema["doc"].dataType.names]
    return parsed.select("path", "modified_at", "is_document", *doc)
