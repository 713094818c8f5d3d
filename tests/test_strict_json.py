"""What counts as one JSON object, for messages and landed files alike. All values are made up for the test."""

import pytest
from pyspark.sql import functions as F

from arenaflow.sources.matches import archive_candidates, parse_landing
from arenaflow.sources.topic import all_decoded, rejects

NOT_OBJECTS = [
    "{'match_id': 5}", '{"match_id": 5} trailing', '{"match_id": 5}{"match_id": 6}', '{"match_id": 5}]', '{"match_id": 5, "kda": NaN}',
    '{"match_id": 5, "player_name": "a\nb"}', '{"match_id": 5', "[]", '[{"match_id": 5}]', "null", "7", '"text"', "",
]


@pytest.fixture(scope="module")
def messages(spark):
    values = [*NOT_OBJECTS, '{"match_id": 5, "player_name": 77, "kda": "NaN", "kills": "3", "deaths": 2}', ' {"match_id": 6, "kda": 1.25} ', "{}"]
    rows = [(b"k", v.encode(), "t", 0, i) for i, v in enumerate(values)] + [(b"k", None, "t", 1, 0), (b"k", b'{"match_id": 5, "team": "\xff"}', "t", 1, 1)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long").withColumn(
        "timestamp", F.lit("2026-04-01 00:00:00").cast("timestamp"))


def test_only_single_objects_decode(messages):
    found = {(r.partition, r.offset) for r in rejects(messages).collect()}
    assert found == {(0, i) for i in range(len(NOT_OBJECTS))} | {(1, 0), (1, 1)}


def test_values_of_another_type_are_null(messages):
    rows = {r.offset: r for r in all_decoded(messages).where("partition = 0").collect()}
    mixed, plain = rows[len(NOT_OBJECTS)], rows[len(NOT_OBJECTS) + 1]
    assert (mixed.match_id, mixed.player_name, mixed.kda, mixed.kills, mixed.deaths) == (5, None, None, None, 2)
    assert (plain.match_id, plain.kda) == (6, 1.25)


def test_landed_files_follow_the_same_rule(spark):
    files = spark.createDataFrame([(i, v) for i, v in enumerate([*NOT_OBJECTS, '{\n "match_id": 8\n}\n', "{}"])], "n int, content string")
    parsed = {r.n for r in parse_landing(files).where("is_document").collect()}
    assert parsed == {len(NOT_OBJECTS), len(NOT_OBJECTS) + 1}
    assert [r.match_id for r in archive_candidates(files).collect()] == [8]


def test_repeated_keys_do_not_make_a_reject(spark):
    values = ['{"kills": "3", "kills": 2, "match_id": 5}', '{"match_id": 5, "match_id": 6}', '{"match_id": "7", "other": {"a": 1, "a": 2}}', '[{"kills": "3"}]']
    rows = [(b"k", v.encode(), "t", 0, i) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long").withColumn("timestamp", F.current_timestamp())
    assert [r.offset for r in rejects(messages).collect()] == [3]
    assert [(r.match_id, r.kills) for r in all_decoded(messages).orderBy("offset").collect()] == [(5, 2), (6, None), (None, None), (None, None)]
