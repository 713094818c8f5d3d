"""Panels from stored time buckets equal those counted from the documents."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from arenaflow.operators import dashboard
from arenaflow.operators.pick_history import DAY, HOUR, WIDTHS, PickHistory, cover
from arenaflow.plans import serving_jobs


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _iso(t):
    return t.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def test_cover_has_every_time_once():
    rng = random.Random(2)
    for _ in range(200):
        start = rng.choice([rng.randrange(90 * DAY), rng.randrange(90) * DAY])
        end = start + rng.choice([0, 1, rng.randrange(HOUR), rng.randrange(80 * DAY), rng.randrange(80) * DAY])
        parts = cover(start, end)
        assert [p[1] for p in parts] + [end] == [start] + [p[2] for p in parts] if parts else start == end
        assert all(width in (0, *WIDTHS) and (not width or first % width == last % width == 0) for width, first, last in parts)
        assert all(last - first < HOUR or width for width, first, last in parts) and len(parts) <= 7


def test_any_range_equals_counting_documents_also_after_changes(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    stored = serving_jobs.serving(spark, folder).select("doc_id", "timestamp", "hero_name")
    midnight = datetime(2026, 4, 2, tzinfo=timezone.utc)
    extra = spark.createDataFrame([("a", _iso(midnight), "Made up"), ("b", "not a time", "Made up"), ("c", _iso(midnight), None)], stored.schema)
    documents, history = stored.unionByName(extra), PickHistory(spark, scratch_dir)
    history.change(documents)
    replaced = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    new = documents.where(replaced).withColumn("hero_name", F.lit("Another")).limit(20)
    history.change(new, documents.where(replaced))
    documents = documents.where(~replaced).unionByName(new).cache()
    rng = random.Random(4)
    for start in (midnight, midnight - timedelta(days=1), midnight + timedelta(seconds=rng.randrange(10**6))):
        end = start + timedelta(microseconds=rng.randrange(40 * DAY) if start != midnight else 0)
        expected = dashboard.hero_pick_top(dashboard.in_time_range(documents, _iso(start), _iso(end)))
        assert _rows(history.top(_iso(start), _iso(end))) == _rows(expected)


def test_daily_panels(spark, scratch_dir):
    # Made-up documents: one at midnight, one in the day after it.
    rows = [("2026-04-01T00:00:00+00:00", "A"), ("2026-04-01T13:00:00Z", "B"), (None, "C")]
    history = PickHistory(spark, scratch_dir)
    history.change(spark.createDataFrame(rows, "timestamp STRING, hero_name STRING"))
    found = _rows(history.daily_panels([1, 2]).select(F.dayofmonth("as_of"), "range_days", "rank", "hero_name", "pick_count"))
    assert found == [(1, 1, 1, "A", 1), (1, 2, 1, "A", 1), (2, 1, 1, "A", 1), (2, 1, 2, "B", 1), (2, 2, 1, "A", 1), (2, 2, 2, "B", 1),
                     (3, 2, 1, "A", 1), (3, 2, 2, "B", 1)]
