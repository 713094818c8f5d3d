import json

from pyspark.sql import functions as F

from arenaflow.functions.columns import run_stamp
from arenaflow.operators import stats
from arenaflow.operators.events import events_only
from arenaflow.operators.snapshot import reload_snapshot, snapshot_json
from arenaflow.operators.upserts import run_stats_upsert
from arenaflow.plans import collector_jobs, topic_jobs
from arenaflow.schemas import RUN_HERO_STATS_COLUMNS


def test_snapshot_keeps_run_order_and_values(spark, data_root):
    run = collector_jobs.hero_stats_run(spark, f"{data_root}/odd", stamp="2026-05-01T00:00:00.000000+00:00")
    expected = [r.asDict() for r in run.collect()]
    doc = json.loads(snapshot_json(run).first().snapshot)
    assert [list(d) for d in doc] == [RUN_HERO_STATS_COLUMNS] * len(doc)
    assert doc == expected
    picks = [d["total_picks"] for d in doc]
    assert picks == sorted(picks, reverse=True)


def test_snapshot_of_no_rows_is_an_empty_array(spark):
    empty = spark.createDataFrame([], "timestamp STRING, hero_id INT, hero_name STRING, total_picks BIGINT, total_wins BIGINT,"
                                   " win_rate DOUBLE, avg_kills DOUBLE, avg_deaths DOUBLE, avg_assists DOUBLE,"
                                   " avg_kda DOUBLE, avg_gpm DOUBLE, avg_xpm DOUBLE, avg_hero_damage DOUBLE,"
                                   " avg_duration DOUBLE")
    assert snapshot_json(empty).first().snapshot == "[]"
    assert reload_snapshot(snapshot_json(empty)).count() == 0


def test_applying_a_run_twice_gives_the_same_table(spark, data_root, scratch_dir):
    docs = collector_jobs.details(spark, f"{data_root}/odd")
    heroes = collector_jobs.hero_dim(spark, f"{data_root}/odd")
    stamp = run_stamp()
    events = events_only(collector_jobs.derive_events(docs, heroes, "fetched_at"))
    run_a = stats.hero_stats_run(events.where(F.col("match_id") % 2 == 0), stamp)
    run_b = stats.hero_stats_run(events.where(F.col("match_id") % 2 == 1), stamp)
    root = f"{scratch_dir}/heroes"
    run_stats_upsert(spark, root, run_a)
    once = run_stats_upsert(spark, root, run_b)
    twice = run_stats_upsert(spark, root, run_b)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    b_ids = {r.hero_id for r in run_b.collect()}
    a_only = once.where(~F.col("hero_id").isin(list(b_ids)))
    assert a_only.count() == run_a.where(~F.col("hero_id").isin(list(b_ids))).select("hero_id").distinct().count()


def test_partitioned_write_replaces_only_input_dates(spark, data_root, scratch_dir):
    folder = f"{data_root}/odd"
    out = f"{scratch_dir}/by_date"
    first = {r.event_date: r.events for r in topic_jobs.partitioned_event_write(spark, folder, out).collect()}
    assert sum(first.values()) == topic_jobs.events(spark, folder).count()
    written = spark.read.parquet(out)
    one_day = sorted(d for d in first if d is not None)[0]
    subset = written.where(F.col("event_date") == F.lit(one_day)).drop("event_date").limit(3)
    (subset.withColumn("event_date", F.lit(one_day))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(out))
    after = {r.event_date: r.cnt for r in spark.read.parquet(out).groupBy(F.col("event_date").cast("date").alias(
        "event_date")).agg(F.count(F.lit(1)).alias("cnt")).collect()}
    assert after[one_day] == 3
    assert {d: n for d, n in after.items() if d != one_day} == {d: n for d, n in first.items() if d != one_day}
