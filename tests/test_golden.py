from pyspark.sql import functions as F

from arenaflow.operators import dashboard, stats
from arenaflow.operators.events import events_only, player_events
from tests.golden import heroes_df, matches_df


def _events(spark):
    return events_only(player_events(matches_df(spark), heroes_df(spark), "fetched_at")).cache()


def test_player_events_follow_the_rules(spark):
    rows = _events(spark).collect()
    got = {(r.match_id, r.player_slot): (r.player_name, r.team, r.result, r.hero_name, r.kda) for r in rows}
    assert got == {
        (101, 0): ("ann", "Radiant", "WIN", "Mossback", 7.5),
        (101, 1): ("Anonymous", "Radiant", "WIN", "Lanternfox", 0.12),
        (101, 128): ("bo", "Dire", "LOSS", "Reedling", 7.0),
        (102, 0): ("bo", "Radiant", "LOSS", "Mossback", 2.33),
        (102, 128): ("ann", "Dire", "WIN", "Unknown Hero (24)", 4.0),
        (102, 129): ("Anonymous", "Dire", "WIN", "Lanternfox", 0.0),
        (103, 0): ("ann2", "Radiant", "UNKNOWN", "Mossback", 1.0),
    }
    first = [r for r in rows if r.match_id == 101 and r.player_slot == 0][0]
    assert first.timestamp == "2026-03-01T12:00:00.123456+00:00"
    assert first.event_type == "MATCH_END"
    # Absent numbers become 0.
    empty = [r for r in rows if r.match_id == 102 and r.player_slot == 129][0]
    assert (empty.kills, empty.deaths, empty.assists, empty.gpm, empty.level) == (0, 0, 0, 0, 0)
    assert [r.radiant_score for r in rows if r.match_id == 103] == [0]


def test_hero_stats_golden(spark):
    hs = {r.hero_id: r for r in stats.hero_stats(_events(spark), "stamp").collect()}
    assert (hs[1].total_picks, hs[1].total_wins, hs[1].win_rate) == (3, 1, 33.33)
    assert (hs[1].avg_kills, hs[1].avg_deaths, hs[1].avg_assists, hs[1].avg_kda) == (4.0, 2.0, 3.67, 3.61)
    assert (hs[1].avg_gpm, hs[1].avg_duration) == (400.0, 1700.67)
    assert (hs[2].total_picks, hs[2].total_wins, hs[2].win_rate, hs[2].avg_kda) == (2, 2, 100.0, 0.06)
    assert (hs[2].avg_gpm, hs[2].avg_duration) == (150.0, 2100.5)
    assert (hs[14].avg_kda, hs[24].avg_kda, hs[24].hero_name) == (7.0, 4.0, "Unknown Hero (24)")
    assert {r.timestamp for r in hs.values()} == {"stamp"}


def test_player_performance_golden(spark):
    pp = {(r.account_id, r.player_name): r for r in stats.player_performance(_events(spark)).collect()}
    assert set(pp) == {(11, "ann"), (12, "bo"), (11, "ann2"), (None, "Anonymous")}
    ann = pp[(11, "ann")]
    assert (ann.games_played, ann.wins, ann.win_rate, ann.avg_kda) == (2, 2, 100.0, 5.75)
    assert (ann.total_kills, ann.total_deaths, ann.total_assists) == (18, 6, 13)
    # Exact hundredths: (7.0 + 2.33) / 2 = 4.665 rounds half up to 4.67.
    assert pp[(12, "bo")].avg_kda == 4.67
    anon = pp[(None, "Anonymous")]
    assert (anon.games_played, anon.wins, anon.avg_kda, anon.total_deaths) == (2, 2, 0.06, 8)


def test_match_trends_and_event_duration_golden(spark):
    ev = _events(spark).withColumn("msg_timestamp", F.current_timestamp()).withColumn(
        "partition", F.lit(0)).withColumn("offset", F.lit(0).cast("bigint"))
    row = stats.match_trends(stats.distinct_matches(ev)).first()
    assert tuple(row) == (3, 1701.0, 1, 1, 15.0, 20.0, 2401, 901)
    avg = stats.avg_event_duration(ev).first().avg_duration
    assert abs(avg - 13504 / 7) < 1e-9


def test_team_result_breakdown_golden(spark):
    out = {(r.team, r.result): (r.team_count, r.result_count) for r in
           dashboard.team_result_breakdown(_events(spark)).collect()}
    assert out == {
        ("Radiant", "WIN"): (4, 2), ("Radiant", "LOSS"): (4, 1), ("Radiant", "UNKNOWN"): (4, 1),
        ("Dire", "WIN"): (3, 2), ("Dire", "LOSS"): (3, 1),
    }


def test_missing_catalog_uses_fallback_whole(spark):
    from arenaflow.sources.heroes import hero_dimension

    empty = spark.createDataFrame([], "hero_id INT, localized_name STRING")
    dim = hero_dimension(spark, empty, fallback=[(1, "Fallback One"), (7, "Fallback Seven")])
    assert sorted(tuple(r) for r in dim.collect()) == [(1, "Fallback One"), (7, "Fallback Seven")]
    catalog = spark.createDataFrame([(2, "Lanternfox")], "hero_id INT, localized_name STRING")
    dim = hero_dimension(spark, catalog, fallback=[(1, "Fallback One")])
    assert [tuple(r) for r in dim.collect()] == [(2, "Lanternfox")]
    assert [tuple(r) for r in hero_dimension(spark, None, [(3, "Three")]).collect()] == [(3, "Three")]


def test_run_hero_stats_follow_python_arithmetic(spark):
    events = _events(spark)
    rows = events.collect()
    got = {r.hero_id: r for r in stats.hero_stats_run(events, "stamp").collect()}
    for hero_id in {r.hero_id for r in rows}:
        mine = [r for r in rows if r.hero_id == hero_id]
        picks = len(mine)
        wins = sum(1 for r in mine if r.result == "WIN")
        assert got[hero_id].avg_kda == round(sum(r.kda for r in mine) / picks, 2)
        assert got[hero_id].avg_kills == round(sum(r.kills for r in mine) / picks, 2)
        assert got[hero_id].win_rate == round(100 * wins / picks, 2)
    # Bo's two games are KDA 7.0 and 2.33: the double mean 4.665000000000001 rounds up.
    bo = spark.createDataFrame([(1, "X", 7.0, "WIN"), (1, "X", 2.33, "LOSS")],
                               "hero_id INT, hero_name STRING, kda DOUBLE, result STRING")
    for c in ("kills", "deaths", "assists", "gpm", "xpm", "hero_damage", "duration"):
        bo = bo.withColumn(c, F.lit(0))
    assert stats.hero_stats_run(bo, "s").first().avg_kda == round((7.0 + 2.33) / 2, 2) == 4.67
