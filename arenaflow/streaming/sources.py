"""Streaming readers for the event topic and landed file versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
)
FILE_VERSION_DDL = "path STRING, modified_at TIMESTAMP, content STRING"
# The fixed schema of Spark's binary file source.
BINARY_FILE_DDL = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic messages landed as Parquet files under ``path`` (a folder or glob), as a stream."""
    reader = spark.readStream.schema(MESSAGE_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_message_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """A live Kafka topic as a stream, from the earliest offset. Needs the Kafka connector."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def file_version_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed file versions ``(path, modified_at, content)`` stored as Parquet rows, as a stream."""
    reader = spark.readStream.schema(FILE_VERSION_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landing_json_stream(spark: SparkSession, path: str) -> DataFrame:
    """Raw landed JSON files as a stream of ``(path, modified_at, content)``."""
    from pyspark.sql import functions as F

    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_DDL)
        .load(path)
        .select(
            F.col("path"),
            F.col("modificationTime").alias("modified_at"),
            F.col("content").cast("string").alias("content"),
        )
    )
