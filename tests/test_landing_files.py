"""Raw landed JSON files read as a batch and as a stream."""

import json
import os

from arenaflow.sources.matches import landing_documents, read_landing_json
from arenaflow.streaming.sources import landing_json_stream


def _land(folder):
    os.makedirs(folder, exist_ok=True)
    # Made-up match documents and broken bodies for the test.
    bodies = {
        "match_1.json": json.dumps({"match_id": 1, "duration": 100, "radiant_win": True,
                                    "players": [{"player_slot": 0, "hero_id": 5, "kills": 2}]}, indent=2),
        "match_2.json": json.dumps({"match_id": "2", "players": []}, indent=2),
        "match_3.json": '{"match_id": 3, "players": [',
        "match_4.json": "",
    }
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(body)


def test_read_landing_json_batch(spark, scratch_dir):
    folder = f"{scratch_dir}/landing"
    _land(folder)
    docs = landing_documents(read_landing_json(spark, folder)).collect()
    assert sorted(((r.match_id, r.duration) for r in docs), key=str) == [(1, 100), (None, None)]


def test_landing_json_stream(spark, scratch_dir):
    folder = f"{scratch_dir}/landing"
    _land(folder)
    seen = []
    query = (
        landing_json_stream(spark, folder).writeStream
        .foreachBatch(lambda df, _: seen.extend(landing_documents(df).select("match_id").collect()))
        .option("checkpointLocation", f"{scratch_dir}/ck")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert sorted(r.match_id for r in seen if r.match_id is not None) == [1]
    assert len(seen) == 2
