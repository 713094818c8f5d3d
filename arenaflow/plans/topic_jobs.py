"""Jobs over the event topic (``match_log_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions.columns import parse_iso_instant, run_stamp, utc_date
from arenaflow.operators import consistency, drafts, players, repair, reports, stats, strength
from arenaflow.operators.latest import latest_by
from arenaflow.plans.batch_job import keyed_hero_stats, run_batch_job
from arenaflow.schemas import EVENT_COLUMNS
from arenaflow.sinks.versioned import VersionedTable
from arenaflow.sinks.workspace import run_folder
from arenaflow.sources import topic
from arenaflow.sources.tables import read_table

TOPIC = "match_log_messages"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event topic's messages as stored in ``tables_dir``."""
    return read_table(spark, tables_dir, TOPIC)


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded topic events with ``msg_timestamp``, ``partition`` and ``offset``."""
    return topic.decoded_events(messages(spark, tables_dir))


def latest_copies(decoded: DataFrame) -> DataFrame:
    """One event per (match_id, player_slot), NULL a value: the latest published copy."""
    return latest_by(decoded, ["match_id", "player_slot"], topic.MESSAGE_ORDER)


def topic_batch_read(
    spark: SparkSession, tables_dir: str, ranges: topic.OffsetRanges | None = None
) -> DataFrame:
    """Messages within per-partition ``[start, end)`` offsets; default the whole topic."""
    return topic.slice_offsets(messages(spark, tables_dir), ranges).select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )


def topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its partition, offset and 27 decoded fields; rejects give all NULL."""
    return topic.all_decoded(messages(spark, tables_dir))


def topic_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be decoded as an event, copied unchanged."""
    return topic.rejects(messages(spark, tables_dir))


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: message count, offset and publish-time ranges, NULL values."""
    return topic.partition_summary(messages(spark, tables_dir))


def hero_stats(spark: SparkSession, tables_dir: str, stamp: str | None = None) -> DataFrame:
    """Per (hero_id, hero_name) statistics over every decoded event, redeliveries counted again."""
    return stats.hero_stats(events(spark, tables_dir), stamp or run_stamp())


def player_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (account_id, player_name) statistics over every decoded event."""
    return stats.player_performance(events(spark, tables_dir))


def hero_stats_dedup(spark: SparkSession, tables_dir: str, stamp: str | None = None) -> DataFrame:
    """Hero statistics over the latest published copy of each (match_id, player_slot)."""
    return stats.hero_stats(latest_copies(events(spark, tables_dir)), stamp or run_stamp())


def player_performance_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player statistics over the latest published copy of each (match_id, player_slot)."""
    return stats.player_performance(latest_copies(events(spark, tables_dir)))


def hero_stats_by_patch(spark: SparkSession, tables_dir: str, patch: str = "2026-03-31T12:00:00Z") -> DataFrame:
    """Hero statistics by hero id before and after the ``patch`` instant, under the hero's latest name."""
    return stats.hero_stats_by_patch(events(spark, tables_dir), patch, topic.MESSAGE_ORDER)


def player_hero_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and hero: games, wins and average KDA over every decoded event."""
    return stats.player_hero_breakdown(events(spark, tables_dir))


def hero_pair_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each hero fares alongside and against each other hero, redeliveries removed."""
    return drafts.hero_pair_stats(drafts.lineups(events(spark, tables_dir), topic.MESSAGE_ORDER))


def hero_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact percentiles of each hero's KDA, gold, experience, damage and last hits, redeliveries removed."""
    copies = latest_by(
        events(spark, tables_dir), ["match_id", "player_slot"], topic.MESSAGE_ORDER, ["hero_id", *drafts.BENCHMARK_METRICS]
    )
    return drafts.hero_benchmarks(copies)


def draft_win_model(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Learn how the picked heroes bear on winning and give every match Radiant's chance to win.

    The weights are stored in ``<out_root>/hero_weights`` for later scoring. Without matches won by
    either side there is nothing to learn, and no row.
    """
    out_root = out_root or run_folder(spark, "draft_win_model")
    drafts.lineups(events(spark, tables_dir), topic.MESSAGE_ORDER).write.parquet(f"{out_root}/lineups")
    matches = spark.read.parquet(f"{out_root}/lineups")
    weights = drafts.fit_draft_weights(matches)
    if weights is None:
        return spark.createDataFrame([], "match_id BIGINT, radiant_win BOOLEAN, win_probability DOUBLE")
    weights.coalesce(1).write.parquet(f"{out_root}/hero_weights")
    return drafts.score_drafts(matches, spark.read.parquet(f"{out_root}/hero_weights"))


def distinct_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per match id from its latest published event."""
    return stats.distinct_matches(events(spark, tables_dir))


def match_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row summary over distinct matches; redeliveries never add a match."""
    return stats.match_trends(stats.distinct_matches(events(spark, tables_dir)))


def avg_event_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration over event rows with a match id, each match weighted by its events."""
    return stats.avg_event_duration(events(spark, tables_dir))


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events and the number of hero and player groups."""
    return stats.batch_summary(events(spark, tables_dir))


def event_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` decoded events by publish time, partition and offset (a top-k)."""
    ev = events(spark, tables_dir)
    return ev.orderBy(*topic.MESSAGE_ORDER).limit(n).select("partition", "offset", *EVENT_COLUMNS)


def top_heroes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most picked heroes with picks and win rate."""
    order = [F.desc("total_picks"), F.asc_nulls_last("hero_id"), F.asc_nulls_last("hero_name")]
    top = stats.ranked(hero_stats(spark, tables_dir), order, 10)
    return top.select("rank", "hero_name", "total_picks", "win_rate")


def top_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten players with the highest rounded average KDA; no minimum of games."""
    order = [F.desc_nulls_last("avg_kda"), F.asc_nulls_last("account_id"), F.asc_nulls_last("player_name")]
    top = stats.ranked(player_performance(spark, tables_dir), order, 10)
    return top.select("rank", "player_name", "games_played", "avg_kda", "win_rate")


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches published more than once, with the slots whose copies differ."""
    return reports.redelivery_report(events(spark, tables_dir))


def player_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts seen under two or more display names."""
    return reports.name_changes(events(spark, tables_dir))


def hero_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hero ids carried under two or more names, with the earliest and latest name."""
    return reports.hero_name_conflicts(events(spark, tables_dir))


def player_fair_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All players ranked by mean KDA, with averages from few games pulled towards the mean of all; redeliveries removed."""
    return players.fair_ranking(latest_copies(events(spark, tables_dir)))


def player_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A rating for every player by the matches won and lost, teammates and opponents taken into account."""
    decoded = events(spark, tables_dir)
    return strength.player_strength(latest_copies(decoded), stats.distinct_matches(decoded))


def active_players(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Players active on each day and in the week and month up to it, from one stored sketch a day."""
    path = f"{out_root or run_folder(spark, 'active_players')}/daily_players"
    players.daily_player_sketches(events(spark, tables_dir)).write.parquet(path)
    return players.active_players(spark.read.parquet(path))


def game_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game's rank in percent among all games on its hero, by six measures; redeliveries removed."""
    return players.game_grades(latest_copies(events(spark, tables_dir)))


def event_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events that break a rule by which events are made, one row per rule."""
    return consistency.broken_rules(events(spark, tables_dir))


def reject_repair(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Repair cut-off messages into the table of repaired events and keep the remaining rejects; every reject with its state."""
    out_root = out_root or run_folder(spark, "reject_repair")
    return repair.store_repairs(
        topic_rejects(spark, tables_dir), VersionedTable(spark, f"{out_root}/repaired_events"), VersionedTable(spark, f"{out_root}/rejects"))


def batch_stats_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the batch job into ``out_root`` (default: a fresh run folder) and report."""
    out_root = out_root or run_folder(spark, "batch_stats_job")
    return run_batch_job(spark, messages(spark, tables_dir), out_root).report


def keyed_overwrite(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write hero statistics keyed by hero id as the serving table's new content."""
    out_root = out_root or run_folder(spark, "keyed_overwrite")
    table = VersionedTable(spark, f"{out_root}/hero_stats_serving")
    version = table.commit(keyed_hero_stats(hero_stats(spark, tables_dir)))
    return spark.read.parquet(version.path)


def partitioned_event_write(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write decoded events partitioned by UTC event date; report rows per date.

    Uses dynamic partition overwrite, so only dates present in the input are
    replaced. Returns the counts read back from the written table; a time
    range read of it prunes other dates at the scan.
    """
    out_path = out_path or f"{run_folder(spark, 'partitioned_event_write')}/match_events_by_date"
    ev = events(spark, tables_dir).select(*EVENT_COLUMNS)
    dated = ev.withColumn("event_date", utc_date(parse_iso_instant("timestamp")))
    # No shuffle before the write: each task writes the dates it holds, so a
    # busy day is spread over many tasks instead of landing in one.
    (
        dated.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(out_path)
    )
    written = spark.read.parquet(out_path)
    return (
        written.groupBy(F.col("event_date").cast("date").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


WAREHOUSE_TABLES = {"matches": "match_events", "hero_usage": "hero_stats", "player_performance": "player_performance"}


def define_warehouse_tables(spark: SparkSession, database: str, locations: dict[str, str]) -> None:
    """Create the SQL tables over written Parquet folders, or point existing ones at the new folders.

    No column list is declared: the table takes its columns and types from
    the files, so it can never declare a narrower type than was written.
    """
    for table, location in locations.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` USING parquet LOCATION '{location}'")
        spark.sql(f"ALTER TABLE `{database}`.`{table}` SET LOCATION '{location}'")


def warehouse_tables(
    spark: SparkSession, tables_dir: str, out_root: str | None = None, database: str = "match_warehouse"
) -> DataFrame:
    """Run the batch job, expose its outputs as SQL tables and count them through SQL."""
    out_root = out_root or run_folder(spark, "warehouse_tables")
    result = run_batch_job(spark, messages(spark, tables_dir), f"{out_root}/outputs")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{out_root}/warehouse.db'")
    locations = {t: result.paths[src] for t, src in WAREHOUSE_TABLES.items() if src in result.paths}
    define_warehouse_tables(spark, database, locations)
    parts = [
        spark.sql(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM `{database}`.`{t}`") for t in locations
    ]
    if not parts:
        return spark.createDataFrame([], "table_name STRING, row_count BIGINT")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
