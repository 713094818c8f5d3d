"""What each of several filters removes from a corpus, whatever the order in which they are applied."""

from __future__ import annotations

import json
from collections.abc import Mapping
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.tables import documents, labels, staged, text_of

CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
STEPS = "array<struct<filter_order: string, step: int, filter: int, before: int, after: int>>"


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters, what the removals of every coalition count towards ``n!`` times its Shapley value.

    Coalitions are numbered by the bits of their filters. Shapley values are the least-squares fit of a sum of one
    value a filter to the removals of all coalitions, weighted by the Shapley kernel, under the constraint that
    the values add up to what all filters remove. The normal equations are the same for any removals, so they are
    solved once, in fractions, with a right-hand side for each coalition.
    """
    every = (1 << n) - 1
    kernel = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, every)}
    rows = [[sum((k for s, k in kernel.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(n)] + [Fraction(1)]
            + [kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(every + 1)] for i in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(s == every) for s in range(every + 1)])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [[int(x * factorial(n)) for x in row[n + 1:]] for row in rows[:n]]


def filter_audit(docs: DataFrame, filters: Mapping[str, Column], marks: Mapping[str, Column], part: Column) -> DataFrame:
    """For every part of ``docs``, order of ``filters`` and step, how many documents that step removes and why.

    ``filters`` maps the name of each filter to the condition under which a document fails it; null means that it
    passes. ``marks`` maps a name to a condition; ``<name>_lost`` counts the documents with it that a step removes.
    Documents are counted by the filters they fail, and from these counts the removals of every set of filters are
    tabulated for each part, so texts are read once whatever the number of orders. A step removes the
    difference of two sets. ``shapley`` is the sum of what its filter removes over all orders.
    Parts may be null. Without documents there are no rows.
    """
    names, every = list(filters), (1 << len(filters)) - 1
    failed = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(filters.values())), F.lit(0))
    counted = docs.groupBy(part.alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("documents"), *[F.count_if(condition).alias(mark) for mark, condition in marks.items()])

    def removals(of: str) -> Column:
        return F.expr("array(" + ", ".join(f"sum(if(failed & {s} != 0, `{of}`, 0))" for s in range(every + 1)) + ")")

    tabulated = counted.groupBy("part").agg(
        F.sum("documents").alias("total"), *[removals(c).alias(c) for c in ("documents", *marks)])

    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": "".join(names[j] for j in order), "step": step, "filter": i, "before": before, "after": before | 1 << i})
            before |= 1 << i
    weights = F.from_json(F.lit(json.dumps(shapley_weights(len(names)))), "array<array<bigint>>")
    rows = tabulated.select("*", F.inline(F.from_json(F.lit(json.dumps(steps)), STEPS)))

    def removed(of: str, coalition: Column) -> Column:
        return F.get(of, coalition)

    here = removed("documents", F.col("after")) - removed("documents", F.col("before"))
    alone = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    weighted = F.zip_with(F.get(weights, F.col("filter")), "documents", lambda weight, count: weight * count)
    return rows.select(
        "part", "filter_order", "step",
        (F.col("total") - removed("documents", F.col("after"))).alias("kept"), here.alias("removed"),
        (removed("documents", alone) - here).alias("redundant"),
        (removed("documents", F.lit(every)) - removed("documents", F.lit(every) - alone)).alias("unique_fails"),
        *[(removed(m, F.col("after")) - removed(m, F.col("before"))).alias(f"{m}_lost") for m in marks],
        F.aggregate(weighted, F.lit(0).cast("bigint"), lambda total, x: total + x).alias("shapley"),
    )


def text_failures(text: str) -> tuple[bool, bool, bool, bool]:
    """Whether a text is too short (A), repeats its words (B), has many capitals (C) or odd symbols (D)."""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text),
            len(data.translate(None, SYMBOLS)) < len(data))


def _text_failures(texts: pa.Array) -> pa.Array:
    found = [text_failures(text.as_py()) for text in texts]
    return pa.StructArray.from_arrays([pa.array(column, pa.bool_()) for column in zip(*found, strict=True)] or [pa.array([], pa.bool_())] * 4, list("ABCD"))


def with_later_copy(rows: DataFrame, digest: str, id_col: str, result: str) -> DataFrame:
    """``rows`` with the boolean ``result``: another row with this ``digest`` has a smaller id.

    Rows repeated with one id are no copies of each other, and neither are rows without an id.
    """
    first = rows.groupBy(digest).agg(F.min(id_col).alias(id_col)).withColumn(f"{result}_first", F.lit(True))
    later = F.col(id_col).isNotNull() & F.col(f"{result}_first").isNull()
    return rows.join(first, [digest, id_col], "left").withColumn(result, later).drop(f"{result}_first")


def audited_filters(docs: DataFrame, marks: DataFrame, *, part_col: str = "lang") -> DataFrame:
    """How five common filters interact on ``docs``: the four of ``text_failures`` and E, copies of an earlier text.

    ``marks`` has a document's ``quality`` and ``toxic`` marks (0 or 1) by ``doc_id``; of repeated ones the greater
    counts. Null texts count as empty and a null part as the empty one. Other columns are ignored.
    """
    text = text_of()
    part = F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")
    failures = F.arrow_udf(_text_failures, "A boolean, B boolean, C boolean, D boolean")(text).alias("failures")
    rows = staged(docs.select("doc_id", part, F.unhex(F.sha2(text, 256)).alias("digest"), failures), "filter-audit")
    marked = marks.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    rows = with_later_copy(rows, "digest", "doc_id", "copy").join(marked, "doc_id", "left")
    filters = {name: F.col(f"failures.{name}") for name in "ABCD"} | {"E": F.col("copy")}
    return filter_audit(rows, filters, {m: F.col(m) for m in ("good", "toxic")}, F.col("part"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The removals of five filters over all documents, by language, order and step."""
    return audited_filters(documents(spark, sf_dir), labels(spark, sf_dir))
