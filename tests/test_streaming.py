"""Streaming jobs end equal to their batch counterparts, whatever the batch split."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from arenaflow.operators.upserts import upsert_matches
from arenaflow.plans import serving_jobs, topic_jobs
from arenaflow.plans.collector_jobs import latest_archive
from arenaflow.sinks.versioned import BlockedTable, VersionedTable
from arenaflow.sources.tables import read_table
from arenaflow.streaming import jobs as stream_jobs
from arenaflow.streaming import landing_streams, topic_streams
from arenaflow.streaming.sources import file_version_stream, message_stream


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land_in_parts(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files, newest rows first, so later copies arrive early."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.desc(order_col))))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i:02d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _run(start):
    q = start()
    q.awaitTermination()


@pytest.fixture(scope="module")
def topic_parts(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("topic"))
    msgs = read_table(spark, f"{data_root}/sf0.01", "match_log_messages")
    staged = _land_in_parts(msgs, f"{folder}/staged", 4, "offset")
    return folder, staged


def _feed(spark, landing, staged_paths):
    for p in staged_paths:
        name = p.rsplit("/", 1)[1]
        spark.read.parquet(p).write.parquet(f"{landing}/{name}")


def test_stream_event_upsert_equals_batch_across_restart(spark, data_root, topic_parts, scratch_dir):
    _, staged = topic_parts
    landing = f"{scratch_dir}/landing"
    base = read_table(spark, f"{data_root}/sf0.01", "event_index")
    ck = f"{scratch_dir}/ck"
    _feed(spark, landing, staged[:2])
    # Small blocks, so batches touch some blocks and leave others in place.
    _run(lambda: topic_streams.start_event_upsert(message_stream(spark, f"{landing}/*", 1), scratch_dir, ck, base=base,
                                                  refresh_panels=True, block_size=2_000))
    _feed(spark, landing, staged[2:])
    _run(lambda: topic_streams.start_event_upsert(message_stream(spark, f"{landing}/*", 1), scratch_dir, ck, base=base,
                                                  refresh_panels=True, block_size=2_000))
    tables = topic_streams.ServingTables(spark, scratch_dir)
    assert [v.version for v in tables.events.versions()] == [0, 1, 2, 3]
    _, blocks = tables.events.manifest()
    assert len(blocks) > 4 and len(set(blocks.values())) > 1
    expected = serving_jobs.event_upsert(spark, f"{data_root}/sf0.01", f"{scratch_dir}/batch")
    _same(topic_streams.serving_table(spark, scratch_dir), expected)
    panel = tables.top20.read().select("rank", "hero_name", "pick_count")
    from arenaflow.operators import dashboard
    _same(panel, dashboard.hero_pick_top(expected))
    _same(tables.team_result.read(), dashboard.team_result_breakdown(expected))
    _same(tables.hero_counts.read(), dashboard.hero_pick_counts(expected))
    _same(tables.pair_counts.read(), dashboard.team_result_counts(expected))
    rejects = tables.rejects.read_all()
    assert rejects.count() == topic_jobs.topic_rejects(spark, f"{data_root}/sf0.01").count()


def test_stream_hero_stats_and_trends_equal_batch(spark, data_root, topic_parts, scratch_dir):
    _, staged = topic_parts
    landing = f"{scratch_dir}/landing"

    def run_both():
        _run(lambda: topic_streams.start_hero_stats(message_stream(spark, f"{landing}/*", 1), scratch_dir,
                                                    f"{scratch_dir}/ck_stats"))
        _run(lambda: topic_streams.start_match_trends(message_stream(spark, f"{landing}/*", 1), scratch_dir,
                                                      f"{scratch_dir}/ck_trends", block_size=2_000))

    _feed(spark, landing, staged[:3])
    run_both()
    _feed(spark, landing, staged[3:])
    run_both()
    sf = f"{data_root}/sf0.01"
    got = VersionedTable(spark, f"{scratch_dir}/hero_stats").read().drop("timestamp")
    _same(got, topic_jobs.hero_stats(spark, sf).drop("timestamp"))
    trends = VersionedTable(spark, f"{scratch_dir}/match_trends").read()
    _same(trends, topic_jobs.match_trends(spark, sf))


def test_stream_raw_archive_keeps_newest_version(spark, data_root, scratch_dir):
    files = read_table(spark, f"{data_root}/odd", "match_files")
    staged = _land_in_parts(files, f"{scratch_dir}/staged", 3, "modified_at")
    landing = f"{scratch_dir}/landing"
    _feed(spark, landing, staged)
    _run(lambda: landing_streams.start_raw_archive(file_version_stream(spark, f"{landing}/*", 1), scratch_dir,
                                                   f"{scratch_dir}/ck", block_size=50))
    expected = latest_archive(files).drop("path")
    _same(landing_streams.archive_table(spark, scratch_dir), expected)


def test_stream_ingest_publishes_once_and_upserts(spark, data_root, scratch_dir):
    from arenaflow.plans.collector_jobs import hero_dim

    sf = f"{data_root}/odd"
    files = read_table(spark, sf, "match_files")
    staged = _land_in_parts(files, f"{scratch_dir}/staged", 2, "modified_at")
    landing = f"{scratch_dir}/landing"
    _feed(spark, landing, staged)
    heroes = hero_dim(spark, sf)
    for _ in range(2):
        _run(lambda: landing_streams.start_ingest(file_version_stream(spark, f"{landing}/*", 1), heroes, scratch_dir,
                                                  f"{scratch_dir}/ck", block_size=5_000))
    tables = landing_streams.LandingTables(spark, scratch_dir)
    serving = landing_streams.ingested_serving(spark, scratch_dir)
    published = tables.topic.read_all()
    # Every event is published exactly once: one message per event of every decodable version.
    from arenaflow.operators.events import player_events
    from arenaflow.sources.matches import landing_documents
    events = player_events(landing_documents(files), heroes, "modified_at", keep=("modified_at", "path"))
    assert published.count() == events.count()
    assert serving.count() == events.select(F.concat_ws("_", F.coalesce(F.col("match_id").cast("string"), F.lit("None")),
                                                        F.col("player_slot").cast("string"))).distinct().count()
    assert serving.groupBy("doc_id").count().where("count > 1").count() == 0


def test_replayed_batch_leaves_the_same_table(spark, data_root, scratch_dir):
    msgs = read_table(spark, f"{data_root}/odd", "match_log_messages")
    base = read_table(spark, f"{data_root}/odd", "event_index")
    early = msgs.where(F.col("offset") % 2 == 0)
    late = msgs.where(F.col("offset") % 2 == 1)

    def run(root, replay):
        tables = topic_streams.ServingTables(spark, root)
        handle = topic_streams.event_upsert_handler(tables, base, refresh_panels=True, block_size=5_000)
        handle(early, 0)
        if replay:
            handle(early, 0)
        handle(late, 1)
        if replay:
            handle(late, 1)
        return tables

    once = run(f"{scratch_dir}/once", False)
    twice = run(f"{scratch_dir}/twice", True)
    _same(topic_streams.serving_table(spark, f"{scratch_dir}/once"), topic_streams.serving_table(spark, f"{scratch_dir}/twice"))
    _same(once.top20.read(), twice.top20.read())
    _same(once.hero_counts.read(), twice.hero_counts.read())
    assert once.rejects.read_all().count() == twice.rejects.read_all().count()
    _same(topic_streams.serving_table(spark, f"{scratch_dir}/once"),
          serving_jobs.event_upsert(spark, f"{data_root}/odd", f"{scratch_dir}/batch"))


def test_archive_and_trends_rewrite_only_touched_blocks(spark, scratch_dir):
    def update(*rows):
        return spark.createDataFrame(rows, "match_id BIGINT, seen INT, raw STRING")

    table = BlockedTable(spark, f"{scratch_dir}/archive")
    upsert_matches(table, update((1, 5, "a"), (12, 5, "b"), (25, 5, "c"), (None, 5, "d")), ["seen"], ["raw"], 0, 10)
    second = upsert_matches(table, update((12, 4, "old"), (13, 6, "new"), (None, 6, "e")), ["seen"], ["raw"], 1, 10)
    assert second.blocks == (-1, 1) and second.rows == 3
    assert {(r.match_id, r.raw) for r in table.read().collect()} == {(1, "a"), (12, "b"), (13, "new"), (25, "c"), (None, "e")}


def test_streams_without_rows_give_empty_tables(spark, data_root, scratch_dir):
    for name in ("match_files", "match_log_messages"):
        read_table(spark, f"{data_root}/odd", name).limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    spark.createDataFrame([], "hero_id INT, localized_name STRING").write.parquet(f"{scratch_dir}/hero_catalog.parquet")
    assert stream_jobs.stream_raw_archive(spark, scratch_dir, f"{scratch_dir}/a").count() == 0
    assert stream_jobs.stream_ingest(spark, scratch_dir, f"{scratch_dir}/b").count() == 0
    assert stream_jobs.stream_match_trends(spark, scratch_dir, f"{scratch_dir}/c").first().total_matches == 0


def _kept_while_writing(spark, scratch_dir, monkeypatch, start):
    """Run a stream over 300 long messages and a broken one; returns the bytes of text and those kept in memory for the batch."""
    # Messages made up for the test; the jobs ignore the field "note".
    values = [json.dumps({"match_id": 7 + i // 10, "player_slot": i % 10, "hero_id": 1, "hero_name": "Ash", "account_id": i, "note": "x" * 5000})
              for i in range(300)] + ["{broken"]
    messages = spark.createDataFrame([(v, 0, i) for i, v in enumerate(values)], "value string, partition int, offset bigint")
    messages.selectExpr("encode(offset, 'UTF-8') as key", "encode(value, 'UTF-8') as value", "'t' as topic", "partition", "offset",
                        "timestamp_seconds(offset) as timestamp", "0 as timestampType").coalesce(1).write.parquet(f"{scratch_dir}/topic")
    kept, commit = [], VersionedTable.commit

    def watched(table, *args, **kwargs):
        before = {i.id() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()}
        done = commit(table, *args, **kwargs)
        if table.root.endswith("/rejects"):
            kept.append(sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo() if i.id() not in before))
        return done

    monkeypatch.setattr(VersionedTable, "commit", watched)
    _run(lambda: start(message_stream(spark, f"{scratch_dir}/topic"), f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    rejects = VersionedTable(spark, f"{scratch_dir}/out/rejects").read().collect()
    assert [(r.offset, bytes(r.key), bytes(r.value)) for r in rejects] == [(300, b"300", b"{broken")]
    assert len(kept) == 1 and kept[0] > 0
    return sum(map(len, values)), kept[0]


def test_dashboard_stream_keeps_no_text_of_decoded_messages(spark, scratch_dir, monkeypatch):
    text, kept = _kept_while_writing(spark, scratch_dir, monkeypatch, lambda *a: topic_streams.start_event_upsert(*a, refresh_panels=True))
    assert kept < text / 10
    top = topic_streams.ServingTables(spark, f"{scratch_dir}/out").top20.read().collect()
    assert [(r.hero_name, r.pick_count) for r in top] == [("Ash", 300)]


def test_event_upsert_stream_keeps_no_text_of_decoded_messages(spark, scratch_dir, monkeypatch):
    text, kept = _kept_while_writing(spark, scratch_dir, monkeypatch, topic_streams.start_event_upsert)
    assert kept < text / 10
    assert topic_streams.serving_table(spark, f"{scratch_dir}/out").select("doc_id").distinct().count() == 300
