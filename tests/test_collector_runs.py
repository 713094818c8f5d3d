"""The collector run again and again into the same tables."""

import pytest
from pyspark.sql import functions as F

from arenaflow.plans import collector, collector_jobs
from arenaflow.plans.collector import CollectorTables, run_collector
from arenaflow.schemas import EVENT_COLUMNS


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_monthly_runs_end_like_one_run_over_all(spark, data_root, scratch_dir, monkeypatch):
    folder = f"{data_root}/sf0.001"
    many, one = CollectorTables(spark, f"{scratch_dir}/many"), CollectorTables(spark, f"{scratch_dir}/one")

    def fail(*_):
        raise RuntimeError("the run ends here")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(collector, "run_stats_upsert", fail)
        collector_jobs.collector_runs(spark, folder, many.root)
    report = collector_jobs.collector_runs(spark, folder, many.root).orderBy("run_month").collect()
    whole = collector_jobs.collector_run(spark, folder, one.root).first()
    columns = ["doc_id", *EVENT_COLUMNS]
    _same(many.serving.read().select(columns), one.serving.read().select(columns))
    _same(many.archive.read().select("match_id", "archived_at"), one.archive.read().select("match_id", "archived_at"))
    _same(many.messages.read_all(), one.messages.read_all())
    assert sum(r.events_sent for r in report) == whole.events_sent == report[-1].messages_total == many.log_lines.read_all().count()
    stored = collector_jobs.read_table(spark, folder, "event_index").select("doc_id")
    known = {r.doc_id for r in stored.collect()}
    events = collector_jobs.run_events(spark, folder, keep=("fetched_at",)).withColumn("month", F.date_format("fetched_at", "yyyy-MM"))
    by_month = {r.month: set(r.ids) for r in events.groupBy("month").agg(F.collect_set(collector.doc_id("match_id", "player_slot")).alias("ids")).collect()}
    for r in report:
        ids = by_month[r.run_month.strftime("%Y-%m")]
        assert (r.documents_added, r.documents_replaced) == (len(ids - known), len(ids & known))
        known |= ids
        assert r.documents_total == len(known)
    versions = [t.current() for t in (many.serving, many.heroes, many.messages)]
    docs = collector_jobs.details(spark, folder)
    run_collector(spark, docs, collector_jobs.hero_dim(spark, folder), None, many.root, run=report[0].run_month.isoformat())
    assert versions == [t.current() for t in (many.serving, many.heroes, many.messages)]
