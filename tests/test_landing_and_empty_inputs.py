import json

from arenaflow.plans import collector_jobs
from arenaflow.plans.collector import CollectorTables
from arenaflow.sources.tables import read_table


def _python_decode(content):
    try:
        doc = json.loads(content)
    except (TypeError, ValueError):
        return None
    return doc if isinstance(doc, dict) else None


def test_landing_scan_agrees_with_a_python_parse(spark, data_root):
    folder = f"{data_root}/odd"
    rows = {(r.path, r.modified_at): r for r in collector_jobs.raw_landing_scan(spark, folder).collect()}
    files = read_table(spark, folder, "match_files").collect()
    assert len(rows) == len(files)
    for f in files:
        got = rows[(f.path, f.modified_at)]
        doc = _python_decode(f.content)
        assert got.is_document == (doc is not None), f.path
        if doc is None:
            continue
        mid = doc.get("match_id")
        expected_id = mid if isinstance(mid, int) and not isinstance(mid, bool) else None
        assert got.match_id == expected_id, f.path
        players = doc.get("players")
        expected_players = len(players) if isinstance(players, list) else None
        assert (None if got.players is None else len(got.players)) == expected_players, f.path


def test_collector_with_no_document_writes_empty_snapshot(spark, data_root, scratch_dir):
    docs = read_table(spark, f"{data_root}/odd", "match_details").limit(0)
    heroes = collector_jobs.hero_dim(spark, f"{data_root}/odd")
    summary = collector_jobs.run_collector(spark, docs, heroes, None, scratch_dir).first()
    assert tuple(summary) == (0, 0, 0, 0)
    assert CollectorTables(spark, scratch_dir).snapshot.read().first().value == "[]"
