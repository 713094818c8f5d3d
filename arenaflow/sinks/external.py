"""Writers for the external systems the events feed: a Kafka topic and a keyed index.

Both are plain DataFrame writes through Spark's connectors. The connectors
are separate packages (``spark-sql-kafka``, the Elasticsearch Spark
connector); when a format is not given, the same rows go to a Parquet table
with the same columns instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.sources.topic import encode_messages
from arenaflow.sinks.versioned import Version, VersionedTable


def publish_events(events: DataFrame, bootstrap_servers: str | None = None, topic: str | None = None,
                   table: VersionedTable | None = None, version: int | None = None) -> Version | None:
    """Publish events as keyed JSON messages: to Kafka when a broker is given, else to ``table``.

    Kafka partitions messages by key (the match id), so one match's events
    stay in order within a partition.
    """
    messages = encode_messages(events)
    if bootstrap_servers:
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return None
    if table is None:
        raise ValueError("give a Kafka broker or a message table")
    return table.commit(messages, version)


TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def append_to_topic(events: DataFrame, path: str, topic: str, partitions: int = 3, first_offset: int = 0) -> None:
    """Append events as messages to a Parquet table with the columns that a Kafka topic has when read.

    A match's messages share a partition. Offsets start at ``first_offset`` and are unique, with gaps.
    """
    sent = encode_messages(events).select(
        "key", "value", F.lit(topic).alias("topic"), F.pmod(F.hash("key"), F.lit(partitions)).alias("partition"),
        (F.monotonically_increasing_id() + first_offset).alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    sent.write.mode("append").parquet(path)


def write_keyed(df: DataFrame, key: str, fmt: str | None = None, options: Mapping[str, str] | None = None,
                resource: str | None = None, table: VersionedTable | None = None) -> Version | None:
    """Write one document per ``key`` value, replacing the target's content.

    With ``fmt`` (for example ``org.elasticsearch.spark.sql``) the rows go to
    that connector as upserts keyed by ``key``; otherwise they are committed
    as a new version of ``table``. Rows must already be unique on ``key``.
    """
    if fmt:
        writer = df.write.format(fmt).options(**dict(options or {}))
        if resource:
            writer = writer.option("es.resource", resource)
        writer.option("es.mapping.id", key).option("es.write.operation", "upsert").mode("overwrite").save()
        return None
    if table is None:
        raise ValueError("give a connector format or a table")
    return table.commit(df)
