"""Stored keys that repeat, files per block, stable table names and repeated clock hours."""

import datetime as dt

from pyspark.sql import functions as F

from arenaflow.functions.columns import iso_utc, utc_date
from arenaflow.operators.upserts import upsert_into
from arenaflow.plans import serving_jobs, topic_jobs
from arenaflow.sinks.versioned import BlockedTable, VersionedTable


def test_first_commit_leaves_one_row_per_key(spark, scratch_dir):
    base = spark.createDataFrame([("x", 1), ("x", 2), ("z", 3)], "k string, v int")
    new = spark.createDataFrame([("y", 9, 1)], "k string, v int, o int")
    for strategy in ("auto", "shuffle"):
        table = VersionedTable(spark, f"{scratch_dir}/{strategy}")
        upsert_into(spark, table, new, ["k"], ["o"], ["v"], base=base, strategy=strategy)
        assert sorted(r.k for r in table.read().collect()) == ["x", "y", "z"]


def test_blocks_get_few_files(spark, scratch_dir):
    rows = spark.range(0, 4000, 1, 16).select(F.col("id"), (F.col("id") % 20).alias("block"))
    written = BlockedTable(spark, scratch_dir).commit_blocks(rows.repartition(16, "id"))
    files = spark.read.parquet(written.path).select("_metadata.file_path").distinct().count()
    assert len(written.blocks) == 20 and files <= 40


def test_named_tables_show_the_latest_run_once(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    counts = []
    for run in range(2):
        serving_jobs.serving_conform(spark, folder, f"{scratch_dir}/same", name="conformed_events").count()
        counts.append(spark.table("conformed_events").count())
        found = topic_jobs.warehouse_tables(spark, folder, f"{scratch_dir}/run{run}", database="latest_run").collect()
        counts.append({r.table_name: r.row_count for r in found}["matches"])
    assert counts[:2] == counts[2:]
    assert f"{scratch_dir}/run1" in spark.table("latest_run.matches").inputFiles()[0]


def test_utc_stamps_tell_the_repeated_hour_apart(spark):
    """In Sydney clocks went back at 16:00 UTC on 2026-04-04, so 02:30 came twice."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        instants = [int(dt.datetime(2026, 4, 4, h, 30, tzinfo=dt.timezone.utc).timestamp()) for h in (15, 16)]
        df = spark.createDataFrame([(s,) for s in instants], "s long").withColumn("t", F.timestamp_seconds("s"))
        assert [r[0] for r in df.orderBy("s").select(iso_utc("t")).collect()] == [
            "2026-04-04T15:30:00.000000+00:00", "2026-04-04T16:30:00.000000+00:00"]
        assert {r[0] for r in df.select(utc_date("t")).collect()} == {dt.date(2026, 4, 4)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


EVENT = "timestamp string, account_id long, hero_id int, hero_name string, result string, kda double, match_id long, msg_timestamp timestamp, " \
        "partition int, offset long, kills int, deaths int, assists int, gpm int, xpm int, hero_damage int, tower_damage int, last_hits int, duration int"


def made_up_events(spark):
    at = dt.datetime(2026, 4, 1)
    rows = [("2026-03-31T11:59:59+00:00", 1, 7, "Old Name", "WIN", 1.0, 10, at, 0, 1), ("2026-03-31T12:00:00Z", 1, 7, "New Name", "LOSS", 2.01, 11, at, 0, 2),
            ("2026-04-01T00:00:00Z", 1, 7, "Older Copy", "WIN", None, 11, at, 0, 1), ("no date", None, None, None, None, None, None, at, 0, 3)]
    return spark.createDataFrame([r + (1,) * 9 for r in rows], EVENT)


def test_statistics_by_patch_side_and_by_player(spark):
    from arenaflow.operators import stats

    events = made_up_events(spark)
    by_side = stats.hero_stats_by_patch(events, "2026-03-31T12:00:00Z", topic_jobs.topic.MESSAGE_ORDER).collect()
    assert {(r.hero_id, r.patch_side, r.hero_name, r.total_picks, r.total_wins, r.avg_kda, r.win_rate) for r in by_side} == {
        (7, "before", "Old Name", 1, 1, 1.0, 100.0), (7, "after", "New Name", 2, 1, 2.01, 50.0), (None, None, None, 1, 0, None, 0.0)}
    profile = stats.player_hero_breakdown(events).collect()
    assert {tuple(r) for r in profile} == {(1, 7, 3, 2, 1.51), (None, None, 1, 0, None)}


def test_freshness_lags_may_be_negative_or_missing(spark):
    from arenaflow.operators.reports import serving_freshness

    served = spark.createDataFrame([(10, dt.datetime(2026, 3, 31, 23)), (12, dt.datetime(2026, 4, 2))], "match_id long, indexed_at timestamp")
    rows = {r.match_id: (r.publish_lag_s, r.index_lag_s) for r in serving_freshness(made_up_events(spark), served).collect()}
    assert rows == {10: (43201.0, -3600.0), 11: (0.0, None), 12: (None, None)}
