from pyspark.sql import functions as F

from arenaflow.operators import dashboard
from arenaflow.plans import serving_jobs


def test_disjoint_ranges_add_up_to_their_union(spark, data_root):
    serving = serving_jobs.serving(spark, f"{data_root}/odd")
    march = dashboard.in_time_range(serving, "2026-03-01T00:00:00Z", "2026-03-31T23:59:59.999999Z")
    april = dashboard.in_time_range(serving, "2026-04-01T00:00:00+00:00", "2026-04-30T23:59:59.999999+00:00")
    both = dashboard.in_time_range(serving, "2026-03-01T00:00:00Z", "2026-04-30T23:59:59.999999Z")
    parts = dashboard.hero_pick_counts(march).unionByName(dashboard.hero_pick_counts(april))
    summed = parts.groupBy("hero_name").agg(F.sum("pick_count").cast("bigint").alias("pick_count"))
    whole = dashboard.hero_pick_counts(both)
    assert summed.exceptAll(whole).count() == 0 and whole.exceptAll(summed).count() == 0
    assert march.count() + april.count() == both.count()


def test_offsets_in_other_zones_compare_as_instants(spark):
    # Made-up stamps: the same instant written with two offsets, and one unparseable text.
    rows = spark.createDataFrame(
        [("2026-04-01T02:00:00+02:00", "A"), ("2026-04-01T00:00:00Z", "B"), ("yesterday", "C")],
        "timestamp STRING, hero_name STRING",
    )
    got = dashboard.in_time_range(rows, "2026-04-01T00:00:00Z", "2026-04-01T00:00:00Z")
    assert sorted(r.hero_name for r in got.collect()) == ["A", "B"]
