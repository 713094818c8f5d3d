"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.llm.tables import staged


def _star(pairs: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's neighbours (only larger ones, or only smaller ones and itself) with its least neighbour."""
    both = pairs.union(pairs.select("b", "a")).where("a != b") if larger else pairs
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = both.join(least, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return out.where("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b) but the least of its component, that least node as ``root``.

    Alternates between linking the larger neighbours and the smaller neighbours of each
    node with its least neighbour until nothing changes. Each round is written to the shared folder.
    Minima are combined before the shuffle and links are joined, so no task holds a node's whole neighbourhood.
    """
    def directed(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = staged(directed(links), "components")
    before = state(pairs)
    while before[0]:
        pairs = staged(_star(directed(_star(pairs, True)), False), "components")
        now = state(pairs)
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
