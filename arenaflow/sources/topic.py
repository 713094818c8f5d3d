"""The event topic: slices by offset, decoding into events, and rejects.

A message is a row ``(key, value, topic, partition, offset, timestamp, ...)``
as the Kafka source gives it; offline the same columns come from Parquet.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions.columns import message_key
from arenaflow.functions.json_text import with_json_object
from arenaflow.functions.text import event_json
from arenaflow.schemas import EVENT_COLUMNS, EVENT_SCHEMA

# Order in which later copies of a message win: publish time, then partition, then offset.
MESSAGE_ORDER = ["msg_timestamp", "partition", "offset"]

OffsetRanges = Mapping[int, tuple[int | None, int | None]]


def read_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
) -> DataFrame:
    """Batch read of a live Kafka topic with pinned offsets (JSON or earliest/latest).

    Needs the Spark Kafka connector on the classpath.
    """
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .option("failOnDataLoss", "false")
        .load()
    )


def slice_offsets(messages: DataFrame, ranges: OffsetRanges | None = None) -> DataFrame:
    """Messages whose offset lies in ``[start, end)`` of their partition.

    ``ranges`` maps a partition to ``(start, end)``; a None start means the
    earliest message and a None end means past the latest. Partitions not in
    ``ranges`` are read whole; with no ranges the whole topic is returned.
    The predicate is a plain filter on ``partition`` and ``offset``, so it
    reaches the scan as pushed filters.
    """
    if not ranges:
        return messages
    conds: list[Column] = []
    listed = []
    for part, (start, end) in ranges.items():
        c = F.col("partition") == F.lit(int(part))
        if start is not None:
            c = c & (F.col("offset") >= F.lit(int(start)))
        if end is not None:
            c = c & (F.col("offset") < F.lit(int(end)))
        conds.append(c)
        listed.append(int(part))
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    cond = cond | ~F.col("partition").isin(listed)
    return messages.where(cond)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``_event`` (the parsed 27 fields) and ``_reject`` to every message.

    A value decodes when it is valid UTF-8 holding exactly one JSON object. Fields are
    taken by name; a field that is absent or of the wrong JSON type is NULL
    while the others stay. NULL values, invalid UTF-8, invalid or truncated
    JSON, text after the object, and JSON that is not an object are rejects.
    """
    decoded = with_json_object(messages, F.col("value").cast("string"), EVENT_SCHEMA, "_event", "_decodes")
    return decoded.withColumn("_reject", ~F.col("_decodes")).drop("_decodes")


def event_fields() -> list[Column]:
    """The 27 event columns of a classified message, in order."""
    return [F.col(f"_event.{c}").alias(c) for c in EVENT_COLUMNS]


def decoded_events(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "msg_timestamp")) -> DataFrame:
    """Non-reject messages as 27-column events, plus the message columns in ``keep``.

    ``msg_timestamp`` is the message's publish time. One row per message;
    redeliveries stay separate rows.
    """
    cls = classify_messages(messages.withColumnRenamed("timestamp", "msg_timestamp"))
    return cls.where(~F.col("_reject")).select(*[F.col(k) for k in keep], *event_fields())


def all_decoded(messages: DataFrame) -> DataFrame:
    """Every message with its partition and offset and the 27 fields; rejects give all NULL."""
    cls = classify_messages(messages)
    fields = [F.when(~F.col("_reject"), F.col("_event")[c]).alias(c) for c in EVENT_COLUMNS]
    return cls.select("partition", "offset", *fields)


def rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded as an event, copied unchanged."""
    cls = classify_messages(messages)
    return cls.where(F.col("_reject")).select("partition", "offset", "key", "value", "timestamp")


def encode_messages(events: DataFrame) -> DataFrame:
    """Keyed messages: key is the match id text (or ``unknown``), value the event JSON."""
    return events.select(message_key("match_id").alias("key"), F.encode(event_json(), "UTF-8").alias("value"))


def partition_summary(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): message count, offset range, publish-time range and NULL values."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )
