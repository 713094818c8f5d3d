"""Ratings against a small direct solution of the same problem."""

from math import log

import numpy as np

from arenaflow.operators.players import PRIVATE_ACCOUNT
from arenaflow.operators.strength import player_strength
from arenaflow.plans import topic_jobs


def solved(events, matches):
    """Ratings by Newton's method on a dense matrix."""
    won = {m: y for m, y in matches if m is not None and y is not None}
    games = [(m, a, 1 if team == "Radiant" else -1) for m, a, team in events if m in won and team in ("Radiant", "Dire") and a not in (None, PRIVATE_ACCOUNT)]
    rows, accounts = {m: i for i, m in enumerate(won)}, sorted({a for _, a, _ in games})
    columns = {a: j for j, a in enumerate(accounts, 1)}
    x, y = np.zeros((len(rows), len(accounts) + 1)), np.array([won[m] for m in rows], float)
    x[:, 0] = 1
    for m, a, side in games:
        x[rows[m], columns[a]] += side
    w, ridge = np.zeros(x.shape[1]), np.diag([0.0] + [1.0] * len(accounts))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T * (p * (1 - p)) @ x + ridge, x.T @ (p - y) + ridge @ w)
    return {a: (sum(g[1] == a for g in games), 1500 + 400 * w[j] / log(10)) for a, j in columns.items()}


def test_ratings_equal_a_direct_solution(spark, data_root):
    decoded = topic_jobs.events(spark, f"{data_root}/sf0.001").cache()
    events, matches = topic_jobs.latest_copies(decoded), topic_jobs.stats.distinct_matches(decoded)
    expected = solved(events.select("match_id", "account_id", "team").collect(), matches.select("match_id", "radiant_win").collect())
    found = {r.account_id: (r.games, r.rating) for r in player_strength(events, matches).collect()}
    assert found.keys() == expected.keys() and len(found) > 10
    assert all(found[a][0] == expected[a][0] and abs(found[a][1] - expected[a][1]) < 1e-5 for a in found)
    assert player_strength(events, matches.where("radiant_win")).count() == 0
