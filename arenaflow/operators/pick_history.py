"""Hero picks over any time range, from counts stored in a hierarchy of time buckets.

A range is cut into the widest whole buckets that fit, and only its two ends, each shorter than an hour,
are read from the counts by exact time. So a panel over a year reads a few thousand rows, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from arenaflow.functions.columns import parse_iso_instant
from arenaflow.operators.dashboard import TOP_HEROES, top_from_counts
from arenaflow.operators.running import Statistic, add_shares
from arenaflow.sinks.versioned import BlockedTable

HOUR = 3600 * 1_000_000
DAY = 24 * HOUR
#: Widths of the buckets in microseconds, widest first; each is a multiple of the next.
WIDTHS = (32 * DAY, DAY, HOUR)
COUNTS = "hero_name STRING, pick_count BIGINT"


def _stamped(documents: DataFrame) -> DataFrame:
    """Time in microseconds and hero name of each document that has both."""
    at = F.unix_micros(parse_iso_instant("timestamp")).alias("at")
    return documents.select(at, "hero_name").where("at is not null and hero_name is not null")


def _exact_counts(documents: DataFrame) -> DataFrame:
    return _stamped(documents).groupBy("at", "hero_name").agg(F.count(F.lit(1)).alias("pick_count"))


def _bucket_counts(documents: DataFrame) -> DataFrame:
    rows = _exact_counts(documents).withColumn("width", F.explode(F.array(*map(F.lit, WIDTHS))))
    start = (F.col("at") - F.pmod("at", "width")).alias("start")
    return rows.groupBy("width", start, "hero_name").agg(F.sum("pick_count").alias("pick_count"))


EXACT = Statistic("picks_by_time", ("at", "hero_name"), "pick_count", _exact_counts, lambda counts: counts,
                  place=lambda: F.floor(F.col("at") / F.lit(DAY)))
BUCKETS = Statistic("picks_by_bucket", ("width", "start", "hero_name"), "pick_count", _bucket_counts, lambda counts: counts,
                    place=lambda: F.floor(F.col("start") / F.lit(WIDTHS[0])))


def cover(start: int, end: int, widths: Sequence[int] = WIDTHS) -> list[tuple[int, int, int]]:
    """The times from ``start`` to before ``end`` as (width, from, to): whole buckets, and width 0 for what is left at the ends."""
    if start >= end:
        return []
    if not widths:
        return [(0, start, end)]
    width, *narrower = widths
    first, last = -(-start // width) * width, end // width * width
    if first >= last:
        return cover(start, end, narrower)
    return [*cover(start, first, narrower), (width, first, last), *cover(last, end, narrower)]


class PickHistory:
    """Stored pick counts under ``root``: by exact time in parts of a day, and by bucket."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.exact = BlockedTable(spark, f"{root.rstrip('/')}/{EXACT.name}")
        self.buckets = BlockedTable(spark, f"{root.rstrip('/')}/{BUCKETS.name}")

    def change(self, new: DataFrame, old: DataFrame | None = None, version: int | None = None) -> None:
        """Count the documents ``new`` and no longer those in ``old``, which were replaced or deleted."""
        add_shares(self.exact, EXACT, new, old, version)
        add_shares(self.buckets, BUCKETS, new, old, version)

    def counts(self, start: str, end: str) -> DataFrame:
        """Picks per hero name of the documents stamped from ``start`` to ``end``, both ISO-8601 instants and both inclusive."""
        bounds = self.spark.range(1).select(*[F.unix_micros(parse_iso_instant(F.lit(t))) for t in (start, end)]).first()
        parts = []
        for width, first, last in cover(bounds[0], bounds[1] + 1) if None not in bounds else ():
            table, time, block = (self.buckets, "start", WIDTHS[0]) if width else (self.exact, "at", DAY)
            stored = table.read_blocks(set(range(first // block, (last - 1) // block + 1)))
            if stored is not None:
                within = (F.col(time) >= first) & (F.col(time) < last)
                parts.append(stored.where(within & (F.col("width") == width) if width else within).select("hero_name", "pick_count"))
        found = reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], COUNTS))
        return found.groupBy("hero_name").agg(F.sum("pick_count").alias("pick_count"))

    def top(self, start: str, end: str, n: int = TOP_HEROES) -> DataFrame:
        """The hero pick panel over a time range."""
        return top_from_counts(self.counts(start, end), n)

    def daily_panels(self, range_days: Sequence[int], n: int = TOP_HEROES) -> DataFrame:
        """The hero pick panel as of every UTC midnight, over each number of days before it, both ends included."""
        days, exact = self.buckets.read(), self.exact.read()
        if days is None or exact is None:
            return self.spark.createDataFrame([], "as_of TIMESTAMP, range_days INT, rank INT, hero_name STRING, pick_count BIGINT")
        ranges = F.explode(F.array(*map(F.lit, range_days))).alias("range_days")
        days = days.where(F.col("width") == DAY).select("start", "hero_name", "pick_count", ranges)
        later = days.select("*", F.explode(F.sequence(F.lit(1), "range_days")).alias("days_later"))
        within = later.select((F.col("start") + F.col("days_later") * F.lit(DAY)).alias("as_of"), "range_days", "hero_name", "pick_count")
        # A document stamped at midnight also lies in the range that ends there.
        ending = exact.where(F.pmod("at", F.lit(DAY)) == 0).select(F.col("at").alias("as_of"), ranges, "hero_name", "pick_count")
        counted = within.unionByName(ending).groupBy("as_of", "range_days", "hero_name").agg(F.sum("pick_count").alias("pick_count"))
        order = Window.partitionBy("as_of", "range_days").orderBy(F.desc("pick_count"), "hero_name")
        ranked = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
        return ranked.select(F.timestamp_micros("as_of").alias("as_of"), "range_days", "rank", "hero_name", "pick_count")
