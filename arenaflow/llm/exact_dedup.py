"""Exact deduplication in two passes with a Bloom filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.sieve import RepeatFilter
from arenaflow.llm.tables import documents, staged, text_of

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lowered(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document, the copy that stays of those with its text (A-Z in either case).

    The first pass reduces each text to its digest and builds a filter of digests that
    repeat. In the second pass only the rows that the filter reports are
    shuffled and grouped; the rest are known to be single. Of equal texts the row with
    the largest id stays; null ids lose to all others. Rows repeated with one id and text
    are copies of the same document and share its fate. Null texts count as empty.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.sha2(ascii_lowered(text_of(text_col)), 256).alias("text_sha256"))
    rows = staged(rows.withColumn("h", F.xxhash64("text_sha256")), "exact-dedup")
    flagged = RepeatFilter(rows.select("h")).flagged(rows, "h", "maybe").drop("h")
    single = flagged.where("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    doubtful = flagged.where("maybe").drop("maybe")
    groups = doubtful.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = staged(groups, "exact-groups")  # as a table of its own, so that Spark can split a large group's join
    grouped = doubtful.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return single.unionByName(grouped).select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return exact_copies(documents(spark, sf_dir))
