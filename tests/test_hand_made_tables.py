"""Reports over a few made-up matches, messages and documents, with results worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from arenaflow.plans import collector_jobs, serving_jobs, topic_jobs
from tests.golden import heroes_df, matches_df

ANN = {"timestamp": "2026-03-01T00:00:00+00:00", "event_type": "MATCH_END", "match_id": 1, "player_slot": 0, "account_id": 7, "player_name": "ann",
       "hero_id": 1, "hero_name": "Old Name", "assists": 3, "kda": 2.0, "gpm": 100}
BO = ANN | {"player_slot": 128, "account_id": 8, "player_name": "bo", "hero_id": 2, "hero_name": "Reedling", "kda": 1.0, "gpm": None}
LATER = {"timestamp": "2026-04-02T00:00:00.5+00:00"}
MESSAGES = [  # partition, offset, minute of publishing, value
    (0, 10, 0, ANN),
    (0, 11, 1, BO),
    (0, 12, 5, ANN | LATER | {"assists": 4, "hero_name": "New Name", "player_name": "Ann"}),
    (0, 13, 6, BO | LATER),
    (1, 5, 1, BO | LATER | {"match_id": 2, "player_slot": 0, "hero_id": 1, "hero_name": "New Name", "kda": 4.0, "gpm": 300}),
    (1, 6, 2, ANN | {"match_id": None, "account_id": None, "player_name": "Anonymous", "hero_id": 0, "hero_name": "Unknown Hero (0)"}),
    (1, 7, 3, None),
    (1, 9, 4, []),
]


def at(minute):
    return dt.datetime(2026, 4, 5, 12, minute, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(b"k", None if v is None else json.dumps(v).encode(), "log", p, o, at(m), 0) for p, o, m, v in MESSAGES]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int").write.parquet(
        f"{path}/match_log_messages.parquet")
    listed = [(1, 0, 101), (1, 1, 555), (1, 2, 102), (2, 0, 777), (2, 1, 101)]
    spark.createDataFrame(listed, "poll_id long, pos int, match_id long").write.parquet(f"{path}/match_listing.parquet")
    fetched = matches_df(spark)
    again = fetched.where("match_id = 101").withColumn("fetched_at", F.expr("fetched_at + interval 1 day"))
    nameless = fetched.where("match_id = 103").withColumn("match_id", F.lit(None).cast("long"))
    fetched.union(again).union(nameless).write.parquet(f"{path}/match_details.parquet")
    heroes_df(spark).withColumnRenamed("hero_name", "localized_name").write.parquet(f"{path}/hero_catalog.parquet")
    served = spark.createDataFrame([("1_0", 1, 0), ("1_0", 1, 0), ("9_5", 9, 5), ("x", None, 5)], "doc_id string, match_id long, player_slot int")
    served.write.parquet(f"{path}/event_index.parquet")
    return path


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_heroes_by_picks(spark, folder):
    names = {r.hero_id: r.hero_name for r in heroes_df(spark).collect()}
    assert found(collector_jobs.hero_lookup(spark, folder)) == [
        (1, names[1], True, 5), (2, names[2], True, 3), (14, names[14], True, 2), (24, "Unknown Hero (24)", False, 1)]


def test_document_ids(spark, folder):
    first, second = (f"2026-03-0{day}T12:00:00.123456+00:00" for day in (1, 2))
    assert found(collector_jobs.event_document_ids(spark, folder)) == [
        ("101_0", 2, second), ("101_1", 2, second), ("101_128", 2, second), ("102_0", 1, first), ("102_128", 1, first), ("102_129", 1, first),
        ("103_0", 1, first), ("None_0", 1, first)]


def test_listed_matches(spark, folder):
    assert found(collector_jobs.match_batch_select(spark, folder, 2)) == [(1, 0, 101), (1, 1, 555), (2, 0, 777), (2, 1, 101)]
    assert found(collector_jobs.match_batch_select(spark, folder, 1)) == [(1, 0, 101), (2, 0, 777)]
    assert found(collector_jobs.collection_status(spark, folder)) == [
        (101, "collected", 2, 2), (102, "collected", 1, 1), (555, "failed", 1, 0), (777, "failed", 1, 0)]


def test_messages_sent_again(spark, folder):
    assert found(topic_jobs.redelivery_report(spark, folder)) == [(1, 4, 2, 2, 1)]
    assert found(topic_jobs.player_name_changes(spark, folder)) == [(7, ["Ann", "ann"], 2)]
    assert found(topic_jobs.hero_name_conflicts(spark, folder)) == [(1, ["New Name", "Old Name"], 3, "Old Name", "New Name")]


def test_topic_overview(spark, folder):
    summary = topic_jobs.topic_partition_summary(spark, folder).withColumns({c: F.unix_timestamp(c) for c in ("first_at", "last_at")})
    assert found(summary) == [("log", 0, 4, 10, 13, at(0).timestamp(), at(6).timestamp(), 0), ("log", 1, 4, 5, 9, at(1).timestamp(), at(4).timestamp(), 1)]
    assert found(topic_jobs.batch_summary(spark, folder)) == [(6, 4, 4)]
    preview = topic_jobs.event_preview(spark, folder, 3).select("partition", "offset", "match_id", "player_name", "gpm").collect()
    assert [tuple(r) for r in preview] == [(0, 10, 1, "ann", 100), (0, 11, 1, "bo", None), (1, 5, 2, "bo", 300)]


def test_benchmarks_are_values_that_occur(spark, folder):
    assert found(topic_jobs.hero_benchmarks(spark, folder)) == [
        (1, "gpm", 2, 100.0, 100.0, 300.0, 300.0, 300.0), (1, "kda", 2, 2.0, 2.0, 4.0, 4.0, 4.0), (2, "kda", 1, 1.0, 1.0, 1.0, 1.0, 1.0)]


def test_serving_table_beside_the_topic(spark, folder):
    assert found(serving_jobs.serving_counts(spark, folder)) == [("event_index", 4), ("hero_stats_serving", 0)]
    assert found(serving_jobs.serving_vs_topic(spark, folder)) == [(1, 2, 1, "both"), (2, 1, 0, "topic_only"), (9, 0, 1, "serving_only")]
