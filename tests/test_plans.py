"""Physical plans have the shape the design relies on."""

from arenaflow.plans import collector_jobs, serving_jobs, topic_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_hero_lookup_is_a_broadcast_join(spark, data_root):
    plan = _plan(collector_jobs.player_events(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_top_k_queries_use_take_ordered(spark, data_root):
    for fn in (topic_jobs.top_heroes, topic_jobs.top_players, serving_jobs.hero_pick_top20):
        plan = _plan(fn(spark, f"{data_root}/sf0.01"))
        assert "TakeOrderedAndProject" in plan, fn.__name__


def test_no_python_evaluation_in_any_query(spark, data_root):
    sf = f"{data_root}/sf0.01"
    for fn in (topic_jobs.hero_stats, topic_jobs.player_performance, topic_jobs.match_trends,
               topic_jobs.redelivery_report, collector_jobs.player_events, collector_jobs.log_lines,
               collector_jobs.hero_report, serving_jobs.team_result_breakdown, serving_jobs.serving_vs_topic):
        plan = _plan(fn(spark, sf))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (fn.__name__, node)


def test_topic_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(topic_jobs.hero_stats(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<value:binary>" in plan


def test_aggregates_combine_map_side(spark, data_root):
    plan = _plan(topic_jobs.player_performance(spark, f"{data_root}/sf0.01"))
    assert plan.count("HashAggregate") >= 2
    upsert_plan = _optimized(topic_jobs.distinct_matches(spark, f"{data_root}/sf0.01"))
    assert "Window" not in upsert_plan
