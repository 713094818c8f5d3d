"""Rankings, grades, activity, consistency and repairs against plain Python over the same events."""

import json
import math
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pytest

from arenaflow.operators.players import GRADED, PRIVATE_ACCOUNT, active_players, daily_player_sketches
from arenaflow.operators.repair import whole_fields
from arenaflow.plans import topic_jobs
from arenaflow.schemas import EVENT_COLUMNS
from arenaflow.sinks.versioned import VersionedTable


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def kept(spark, folder):
    """The latest copy of each match and slot."""
    latest = {}
    for r in topic_jobs.events(spark, folder).collect():
        key = r.match_id, r.player_slot
        if key not in latest or (r.msg_timestamp, r.partition, r.offset) > (latest[key].msg_timestamp, latest[key].partition, latest[key].offset):
            latest[key] = r
    return list(latest.values())


def half_up(x, digits):
    return math.floor(x * 10**digits + Fraction(1, 2)) / 10**digits


def test_fair_ranking(spark, folder, kept):
    games = defaultdict(list)
    for r in kept:
        if r.kda is not None and r.account_id not in (None, PRIVATE_ACCOUNT):
            games[r.account_id].append(Fraction(round(r.kda * 100), 100))
    accounts, number, total = len(games), sum(map(len, games.values())), sum(map(sum, games.values()))
    fair = {a: half_up((total / accounts + sum(g)) / (Fraction(number, accounts) + len(g)), 4) for a, g in games.items()}
    expected = {(1 + sum(f > fair[a] for f in fair.values()), a, len(g), half_up(sum(g) / len(g), 2), fair[a]) for a, g in games.items()}
    found = topic_jobs.player_fair_ranking(spark, folder).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_grades(spark, folder, kept):
    values = defaultdict(list)
    for r in kept:
        for m in GRADED:
            if r.hero_id and r[m] is not None:
                values[r.hero_id, m].append(r[m])
    expected = {(r.match_id, r.player_slot): (r.account_id, r.hero_id, *[
        None if r[m] is None else 100 * sum(v <= r[m] for v in values[r.hero_id, m]) / len(values[r.hero_id, m]) for m in GRADED]) for r in kept if r.hero_id}
    found = {(r.match_id, r.player_slot): tuple(r)[2:] for r in topic_jobs.game_grades(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert all(a == pytest.approx(b, rel=1e-12) for key in found for a, b in zip(found[key], expected[key], strict=True) if a is not None or b is not None)


def test_active_players_are_within_five_percent(spark):
    # Made-up activity: each day has players of its own, and half of them come back on the next.
    days = {date(2026, 4, 1) + timedelta(days=d): range(d * 2000, d * 2000 + 4000) for d in (0, 1, 2, 9)}
    rows = [(f"{d}T00:30:00+01:00" if i % 2 else f"{d - timedelta(days=1)}T05:00:00Z", i) for d, ids in days.items() for i in ids]
    rows += [("2026-04-05T00:00:00Z", PRIVATE_ACCOUNT), ("no time", 1), (None, 2), ("2026-04-05T00:00:00Z", None)]
    sketches = daily_player_sketches(spark.createDataFrame(rows, "timestamp string, account_id long"))
    found = {(r.event_date, r.period_days): r.players for r in active_players(sketches).collect()}
    seen = {day - timedelta(days=1): set(ids) for day, ids in days.items()}
    assert found.keys() == {(d, n) for d in seen for n in (1, 7, 30)}
    for (day, n), players in found.items():
        exact = len(set().union(*[ids for d, ids in seen.items() if day - timedelta(days=n) < d <= day]))
        assert players == pytest.approx(exact, rel=0.05)


def test_inconsistent_events(spark, folder):
    events = topic_jobs.events(spark, folder).collect()
    groups = defaultdict(set)
    for r in events:
        groups[r.match_id, r.timestamp].add((r.duration, r.game_mode, r.radiant_score, r.dire_score, r.radiant_win))
    expected = set()
    for r in events:
        at = r.partition, r.offset
        if None not in (r.team, r.player_slot) and r.team != ("Radiant" if r.player_slot < 128 else "Dire"):
            expected.add((*at, "team"))
        outcome = "UNKNOWN" if r.radiant_win is None else "WIN" if (r.team == "Radiant") == r.radiant_win else "LOSS"
        if None not in (r.team, r.result) and r.result != outcome:
            expected.add((*at, "result"))
        if None not in (r.kda, r.kills, r.deaths, r.assists) and r.kda != round((r.kills + r.assists) / max(r.deaths, 1), 2):
            expected.add((*at, "kda"))
        if None not in (r.match_id, r.timestamp) and len(groups[r.match_id, r.timestamp]) > 1:
            expected.add((*at, "match"))
    found = topic_jobs.event_consistency(spark, folder).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def by_cutting(value):
    """The longest part before a comma that is an object once closed, by trying every comma."""
    for at in range(len(value) - 1, -1, -1):
        if value[at:at + 1] == b",":
            try:
                text = (value[:at] + b"}").decode()
                if isinstance(json.loads(text, parse_constant=int), dict):
                    return text
            except ValueError:
                pass
    return None


# Made-up damage to messages.
@pytest.mark.parametrize("value", [
    b'{"match_id": 5, "player_name": "a, b', b'{"a": 1, "b": {"c": 2, "d": 3', b'{"a": 1', b'{"a": 1, ', b'[{"a": 1, "b": 2', b"garbage, more", b"", b",", b"{,", b"{ , x",
    b'{"a": "\xc3\xa9, \xff", "b": 1, ', b'{"a": 1, "b": "\xc3', b' {"a": [1, 2], "b": [3, ', b'{"a": 1, "b": 2} x, y', b'{"a": NaN, "b": 2', b'{"a": 01, "b": 2', b'{"a" 1, "b": 2',
    b'{"a": 1, , "b": 2', b'{"a": "x\ty", "b": 2', b'{"a": 1,"a": 2,"c', b'{"a": ' + b"[" * 100_000 + b', "b": 1'])
def test_whole_fields(value):
    if b"[" * 1000 in value:
        assert whole_fields(value) is None
    else:
        assert whole_fields(value) == by_cutting(value)


def test_repair_accounts_for_every_message(spark, folder, scratch_dir):
    rejects = {(r.partition, r.offset): r.value for r in topic_jobs.topic_rejects(spark, folder).collect()}
    for _ in range(2):
        found = topic_jobs.reject_repair(spark, folder, scratch_dir)
    rows = {(r.partition, r.offset): r for r in found.collect()}
    assert found.columns == ["partition", "offset", "state", *EVENT_COLUMNS] and rows.keys() == rejects.keys()
    for key, row in rows.items():
        event = json.loads((by_cutting(bytes(rejects[key])) if rejects[key] else None) or "{}")
        good = all(event.get(c) is not None for c in ("match_id", "player_slot", "hero_id", "hero_name")) and event["hero_id"] != 0
        assert row.state == ("repaired" if good else "rejected")
        assert [row[c] for c in EVENT_COLUMNS] == [event.get(c) if good else None for c in EVENT_COLUMNS]
    stored = [VersionedTable(spark, f"{scratch_dir}/{name}").read() for name in ("repaired_events", "rejects")]
    assert sum(t.count() for t in stored) == len(rejects)
    assert all(bytes(r.value or b"") == bytes(rejects[r.partition, r.offset] or b"") for r in stored[1].collect())
