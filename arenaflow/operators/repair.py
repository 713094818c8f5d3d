"""Repair of topic messages that were cut off on the way."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.functions.json_text import with_json_object
from arenaflow.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from arenaflow.sinks.versioned import VersionedTable

_GAP = re.compile(r"[ \t\r\n]*")
NEEDED = ("match_id", "player_slot", "hero_id", "hero_name")


def _no_constant(name: str) -> None:
    raise ValueError(name)


def whole_fields(value: bytes) -> str | None:
    """The JSON object made of the leading fields of ``value`` that a comma shows to be complete, or None."""
    try:
        text = value.decode()
    except UnicodeDecodeError as error:
        text = value[:error.start].decode()
    decoder, end = json.JSONDecoder(parse_constant=_no_constant), None

    def after_gap(at: int) -> int:
        return _GAP.match(text, at).end()

    at = after_gap(0)
    if text[at:at + 1] != "{":
        return None
    at = after_gap(at + 1)
    if text[at:at + 1] == ",":
        return text[:at] + "}"
    try:
        while text[at:at + 1] == '"':
            _, at = decoder.raw_decode(text, at)
            at = after_gap(at)
            if text[at:at + 1] != ":":
                break
            _, at = decoder.raw_decode(text, after_gap(at + 1))
            at = after_gap(at)
            if text[at:at + 1] != ",":
                break
            end, at = at, after_gap(at + 1)
    except (ValueError, RecursionError):
        pass
    return None if end is None else text[:end] + "}"


def _whole_fields(values: pa.Array) -> pa.Array:
    return pa.array([None if v is None else whole_fields(v) for v in values.to_pylist()], pa.string())


def repaired(rejects: DataFrame) -> DataFrame:
    """Each rejected message with its ``state`` and the fields of the event that is left of it.

    A message that was cut off keeps the fields before the last comma; the others are NULL. It is ``repaired`` if match,
    slot and hero are among them. Otherwise it stays ``rejected``, without fields. Nothing is guessed.
    """
    whole = rejects.withColumn("_whole", F.arrow_udf(_whole_fields, "string")(F.col("value")))
    read = with_json_object(whole, F.col("_whole"), EVENT_SCHEMA, "_event", "_is_object")
    known = F.col("_is_object") & (F.col("_event.hero_id") != 0)
    for name in NEEDED:
        known = known & F.col(f"_event.{name}").isNotNull()
    known = F.coalesce(known, F.lit(False))
    return read.select(
        *rejects.columns, F.when(known, "repaired").otherwise("rejected").alias("state"),
        *[F.when(known, F.col(f"_event.{c}")).alias(f"event_{c}") for c in EVENT_COLUMNS])


def store_repairs(rejects: DataFrame, events: VersionedTable, remaining: VersionedTable) -> DataFrame:
    """Replace the tables of repaired events and of remaining rejects, with their original bytes, by what ``rejects`` gives.

    Both are made from all rejects and known by partition and offset, so however often the repair runs, each
    message is in one of them, once. Returns every reject with its state and event.
    """
    found = repaired(rejects).dropDuplicates(["partition", "offset"]).persist()
    fields = [F.col(f"event_{c}").alias(c) for c in EVENT_COLUMNS]
    events.commit(found.where("state = 'repaired'").select("partition", "offset", *fields))
    remaining.commit(found.where("state = 'rejected'").select(*rejects.columns))
    found.unpersist()
    spark = rejects.sparkSession
    kept = spark.read.parquet(remaining.current().path).select("partition", "offset", F.lit("rejected").alias("state"))
    added = spark.read.parquet(events.current().path).select("partition", "offset", F.lit("repaired").alias("state"), *EVENT_COLUMNS)
    return added.unionByName(kept, allowMissingColumns=True)
