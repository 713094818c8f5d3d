"""Results do not depend on how the input is partitioned."""

from pyspark.sql import functions as F

from arenaflow.operators import dashboard, reports, stats
from arenaflow.plans import topic_jobs


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_statistics_ignore_partitioning(spark, data_root):
    events = topic_jobs.events(spark, f"{data_root}/odd")
    layouts = [events.coalesce(1), events.repartition(13), events.repartition(7, "hero_id").orderBy(F.rand(3))]
    base_hero = stats.hero_stats(events, "s")
    base_player = stats.player_performance(events)
    base_matches = stats.distinct_matches(events)
    base_redelivery = reports.redelivery_report(events)
    for layout in layouts:
        _same(stats.hero_stats(layout, "s"), base_hero)
        _same(stats.player_performance(layout), base_player)
        _same(stats.distinct_matches(layout), base_matches)
        _same(reports.redelivery_report(layout), base_redelivery)
        _same(dashboard.hero_pick_top(layout), dashboard.hero_pick_top(events))
