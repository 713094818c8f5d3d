"""Fetched match documents: the typed match table and the raw landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.functions.json_text import with_json_object
from arenaflow.schemas import RAW_MATCH

_ID_SCHEMA = T.StructType([T.StructField("match_id", T.LongType())])


def read_landing_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed match files (one indented JSON document per file) as raw text rows.

    Returns ``(path, modified_at, content)``, the shape the parsers below take.
    """
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.col("path"),
            F.col("modificationTime").alias("modified_at"),
            F.col("content").cast("string").alias("content"),
        )
    )


def parse_landing(files: DataFrame, content: str = "content") -> DataFrame:
    """Parse each file version into the raw match fields.

    Adds ``doc`` (struct of the fields in ``RAW_MATCH``; a field that is
    absent or of the wrong JSON type is NULL) and ``is_document`` (the content
    is one JSON object). Empty bodies, ``null``, truncated JSON and arrays are
    not documents; they give no events and are quarantined by the jobs.
    """
    return with_json_object(files, F.col(content), RAW_MATCH, "doc", "is_document")


def archive_candidates(files: DataFrame, content: str = "content") -> DataFrame:
    """File versions that are one JSON object with an integer ``match_id``, with that id.

    Only ``match_id`` is extracted, so the rest of the document is skipped by
    the parser rather than materialised.
    """
    found = with_json_object(files, F.col(content), _ID_SCHEMA, "_found", "_is_document")
    return (
        found.where(F.col("_is_document") & F.col("_found.match_id").isNotNull())
        .withColumn("match_id", F.col("_found.match_id"))
        .drop("_found", "_is_document")
    )


def landing_documents(files: DataFrame, content: str = "content") -> DataFrame:
    """Decodable file versions flattened to the raw match columns, keeping the file columns."""
    parsed = parse_landing(files, content)
    keep = [c for c in files.columns if c != content]
    return parsed.where("is_document").select(*keep, "doc.*")
