import numpy as np
import pytest

from arenaflow.operators import drafts, stats
from arenaflow.plans import serving_jobs, topic_jobs
from arenaflow.sinks.versioned import VersionedTable

LINEUPS = "match_id BIGINT, radiant_win BOOLEAN, picks ARRAY<STRUCT<hero_id INT, team STRING, result STRING>>"


def best_weights(x, y):
    """Newton's method on the penalised log loss; the last column of ``x`` is the free intercept."""
    w, penalty = np.zeros(x.shape[1]), np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
    return w


def test_draft_weights_are_the_minimum(spark, data_root, scratch_dir):
    scored = topic_jobs.draft_win_model(spark, f"{data_root}/sf0.01", scratch_dir + "/out").toPandas()
    matches = spark.read.parquet(f"{scratch_dir}/out/lineups").collect()
    heroes = sorted({p.hero_id for m in matches for p in m.picks})
    x = np.zeros((len(matches), len(heroes) + 1))
    x[:, -1] = 1
    for row, m in enumerate(matches):
        for p in m.picks:
            x[row, heroes.index(p.hero_id)] += {"Radiant": 1, "Dire": -1}.get(p.team, 0)
    known = np.array([m.radiant_win is not None for m in matches])
    y = np.array([bool(m.radiant_win) for m in matches], float)
    chance = 1 / (1 + np.exp(-x @ best_weights(x[known], y[known])))
    got = scored.set_index("match_id").win_probability
    assert len(got) == len(matches)
    assert np.abs(got.loc[[m.match_id for m in matches]].to_numpy() - chance).max() < 1e-6


@pytest.mark.parametrize("outcomes", [[], [None], [True, True, None]])
def test_one_sided_outcomes_teach_nothing(spark, outcomes):
    rows = [(i, won, [(1, "Radiant", "WIN")]) for i, won in enumerate(outcomes)]
    assert drafts.fit_draft_weights(spark.createDataFrame(rows, LINEUPS)) is None


def test_matches_without_picks_get_the_share_won(spark):
    matches = spark.createDataFrame([(1, True, []), (2, False, []), (3, False, []), (4, None, []), (5, False, [])], LINEUPS)
    scored = drafts.score_drafts(matches, drafts.fit_draft_weights(matches)).collect()
    assert [r.win_probability for r in scored] == pytest.approx([0.25] * 5)


def test_pairs_of_one_match(spark):
    picks = [(1, "Radiant", "WIN"), (1, "Radiant", "WIN"), (2, "Dire", "LOSS"), (3, None, "WIN")]
    got = {tuple(r) for r in drafts.hero_pair_stats(spark.createDataFrame([(7, True, picks)], LINEUPS)).collect()}
    assert got == {("with", 1, 1, 2, 2, 100.0), ("against", 1, 2, 2, 2, 100.0), ("against", 2, 1, 2, 0, 0.0)}


def test_hero_documents_are_replaced_and_hero_zero_goes(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    first = serving_jobs.hero_stats_serving(spark, folder, scratch_dir + "/out").drop("timestamp").collect()
    again = serving_jobs.hero_stats_serving(spark, folder, scratch_dir + "/out").drop("timestamp").collect()
    keyed = topic_jobs.keyed_overwrite(spark, folder).where("hero_id <> 0")
    assert sorted(first) == sorted(again)
    assert {(r.doc_id, r.total_picks) for r in first} == {(f"hero_{r.hero_id}", r.total_picks) for r in keyed.collect()}
    table = VersionedTable(spark, f"{scratch_dir}/purge")
    serving_jobs.store_hero_documents(table, keyed.limit(3).withColumn("hero_id", keyed.hero_id * 0))
    assert serving_jobs.purge_hero_documents(table) == (3, 0)
    assert serving_jobs.purge_hero_documents(table) == (0, 0)
