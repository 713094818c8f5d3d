import json

from pyspark.sql import functions as F

from arenaflow.schemas import EVENT_COLUMNS
from arenaflow.sources import topic
from arenaflow.sources.topic import encode_messages
from tests.golden import heroes_df, matches_df
from arenaflow.operators.events import events_only, player_events

MSG_DDL = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"


def _messages(spark, values):
    from datetime import datetime

    rows = [(b"1", v, "t", 0, i, datetime(2026, 3, 1, 0, 0, i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MSG_DDL)


def test_decode_and_rejects_split_the_topic(spark):
    good = json.dumps({"match_id": 5, "kills": "7", "kda": 2.5, "player_name": "żółw", "radiant_win": None}).encode()
    # Made-up broken message values for the test.
    values = [good, b"{}", b"[]", b"null", b"not json", b'{"match_id": 5', None, b"\xff\xfe{}", b"", b"42"]
    msgs = _messages(spark, values)
    decoded = topic.decoded_events(msgs).collect()
    rejected = topic.rejects(msgs).collect()
    assert sorted(r.offset for r in decoded) == [0, 1]
    assert sorted(r.offset for r in rejected) == list(range(2, 10))
    ev = [r for r in decoded if r.offset == 0][0]
    assert (ev.match_id, ev.kills, ev.kda, ev.player_name, ev.radiant_win) == (5, None, 2.5, "żółw", None)
    full = topic.all_decoded(msgs).collect()
    assert len(full) == len(values)
    assert all(r.match_id is None for r in full if r.offset >= 1)


def test_encode_then_decode_is_identity(spark):
    events = events_only(player_events(matches_df(spark), heroes_df(spark), "fetched_at"))
    msgs = encode_messages(events)
    back = topic.decoded_events(msgs, keep=()).select(*EVENT_COLUMNS)
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0
    assert topic.rejects(msgs.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0))
                         .withColumn("timestamp", F.current_timestamp())).count() == 0
    first = json.loads(bytes(msgs.first().value).decode())
    assert list(first) == EVENT_COLUMNS


def test_offset_slices_partition_the_topic(spark):
    msgs = _messages(spark, [b"{}"] * 10)
    a = topic.slice_offsets(msgs, {0: (None, 4)})
    b = topic.slice_offsets(msgs, {0: (4, None)})
    assert a.count() + b.count() == 10
    assert a.join(b, ["partition", "offset"]).count() == 0
    assert topic.slice_offsets(msgs, None).count() == 10
