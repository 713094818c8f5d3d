"""A Bloom filter of the hashes that occur more than once, built and applied by DataFrame operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.llm.tables import staged

#: Repeated hashes in one filter. It is broadcast as at most twice as many pairs of longs.
FILTER_HASHES = 2_000_000
#: Positions for each repeated hash. With two positions a hash, about one in 70 others is reported too.
BITS_PER_HASH = 16


class RepeatFilter:
    """Tells hashes that certainly occur once from those that may be repeated, at any number of either.

    The first pass counts hashes alone, already summed where they are read, and keeps those that repeat. The filter is as
    large as their number asks. Beyond ``FILTER_HASHES`` they are dealt to several filters, and ``flagged`` passes over the
    rows once for each.
    """

    def __init__(self, hashes: DataFrame):
        name = hashes.columns[0]
        repeated = staged(hashes.groupBy(F.col(name).alias("h")).count().where("count > 1").select("h"), "repeated-hashes")
        number = repeated.count()
        self.slices = max(1, -(-number // FILTER_HASHES))
        self.bits = 1 << max(6, (min(number, FILTER_HASHES) * BITS_PER_HASH).bit_length())
        hits = repeated.select(self._slice(F.col("h")).alias("slice"), F.explode(F.array(*self._positions(F.col("h")))).alias("at"))
        bit = F.expr("shiftleft(1L, cast(at & 63 as int))")
        words = hits.groupBy("slice", F.shiftright("at", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
        self.words = staged(words, "repeat-filter")

    def _slice(self, hashed: Column) -> Column:
        return F.pmod(F.xxhash64(hashed), F.lit(self.slices))

    def _positions(self, hashed: Column) -> list[Column]:
        """Two independent filter positions of a 64-bit hash."""
        return [hashed.bitwiseAND(F.lit(self.bits - 1)), F.shiftrightunsigned(hashed, 32).bitwiseAND(F.lit(self.bits - 1))]

    def flagged(self, rows: DataFrame, hash_col: str, flag: str) -> DataFrame:
        """``rows`` with the boolean ``flag``: false only if the row's hash certainly occurs once."""
        if self.slices == 1:
            return self._tested(rows, self.words, hash_col, flag)
        parts = [self._tested(rows.where(self._slice(F.col(hash_col)) == i), self.words.where(F.col("slice") == i), hash_col, flag)
                 for i in range(self.slices)]
        return reduce(DataFrame.unionByName, parts)

    def _tested(self, rows: DataFrame, words: DataFrame, hash_col: str, flag: str) -> DataFrame:
        test = F.lit(True)
        for i, at in enumerate(self._positions(F.col(hash_col))):
            word, bits = f"{flag}_word_{i}", f"{flag}_bits_{i}"
            side = words.select(F.col("word").alias(word), F.col("bits").alias(bits))
            rows = rows.join(F.broadcast(side), F.shiftright(at, 6) == F.col(word), "left").drop(word)
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))
            test = test & (F.coalesce(F.col(bits), F.lit(0).cast("long")).bitwiseAND(bit) != 0)
        return rows.withColumn(flag, test).drop(f"{flag}_bits_0", f"{flag}_bits_1")
