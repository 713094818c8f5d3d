"""Removing repeated runs of lines, found in a suffix array over the lines of all documents."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.tables import document_key, documents, free_name, staged, text_of

SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def _ranked(pairs: DataFrame, by: list[str]) -> DataFrame:
    """A rank for each value of the columns ``by`` that occurs at least twice, in sorted order.

    The rank is the place in the distributed sort, so it grows with the values but has gaps.
    """
    repeated = pairs.groupBy(*by).count().where("count > 1").select(*by).orderBy(*by)
    return staged(repeated.withColumn("rank", F.monotonically_increasing_id()), "line-ranks")


def _repeated_together(first: DataFrame, second: DataFrame, apart: int) -> DataFrame:
    """The places where a stretch of ``first`` with one of ``second`` behind it, ``apart`` lines on, occurs again, ranked by both."""
    further = second.select("doc", (F.col("at") - apart).alias("at"), F.col("rank").alias("next"), F.col("words").alias("more"))
    pairs = first.withColumnRenamed("rank", "this").join(further, ["doc", "at"])
    ranked = pairs.join(_ranked(pairs, ["this", "next"]), ["this", "next"])
    return staged(ranked.select("doc", "at", "rank", (F.col("words") + F.col("more")).alias("words")), "line-suffixes")


def repeated_runs(lines: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """The runs (length, rank, doc, at) of ``min_lines`` lines, or of fewer with ``min_words`` words, that occur at least twice.

    ``lines`` has one row a line: doc, at (0, 1, ...), hash and words. Suffixes are ranked by their first line, then by 2, 4, 8
    and more lines: the ranks by k lines, taken at a place and k lines further on, give those by 2k, so the rounds
    grow with the logarithm of ``min_lines``. Other lengths join the ranks of two known ones. A suffix that no other equals
    so far is in its final place and leaves the work. Equal ranks are the intervals of the suffix array with a common
    prefix of so many lines; the runs of ``min_lines`` together cover every longer one.
    """
    ranks = {1: staged(lines.join(_ranked(lines, ["hash"]), "hash").select("doc", "at", "rank", "words"), "line-suffixes")}
    longest = min(min_lines, min_words)  # each line has a word
    for length in range(2, longest + 1):  # runs of fewer lines count by their words
        width = 1 << (length - 1).bit_length() - 1
        ranks[length] = _repeated_together(ranks[width], ranks[length - width], width)
    runs = [df.where(F.col("words") >= min_words) if length < longest else df for length, df in ranks.items()]
    return reduce(DataFrame.union, [df.select(F.lit(length).alias("length"), "rank", "doc", "at") for length, df in zip(ranks, runs, strict=True)])


def _without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the lines of the given numbers; lines without a word are not numbered and go with the line before."""
    out = []
    for text, numbers in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
        numbers, kept, at, dropping = set(numbers or ()), [], -1, False
        for line in text.split("\n"):
            if line.encode().split():
                at += 1
                dropping = at in numbers
            if not dropping:
                kept.append(line)
        out.append({"text": "\n".join(kept), "n_lines": at + 1, "n_removed": len(numbers)})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_removed", pa.int64())]))


def without_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_lines: int = 3,
                           min_words: int = 51, result: str = "lines") -> DataFrame:
    """``docs`` with a struct ``result``: the text left, its number of lines before, and how many were removed.

    A line goes if it lies in a run of at least ``min_lines`` lines or ``min_words`` words that also starts
    earlier, in a document with a smaller id or further up in the same one. So each maximal repeated run
    stays once, a long paragraph counts by itself, and short common lines stay.
    Lines without a word do not count. Null texts count as empty and lose nothing, null ids come first,
    and rows repeated with one id and text are one document. Other columns stay as they are.
    """
    key = document_key(id_col, text_col)
    lines = F.filter(F.split(text_of(text_col), "\n"), lambda line: line.rlike(WORD_CHARACTER))
    words = F.size(F.split(F.regexp_replace("line", f"^{SPACE}|{SPACE}$", ""), SPACE))
    lines = docs.select(key.alias("doc"), F.posexplode(lines).alias("at", "line"))
    lines = lines.select("doc", "at", F.xxhash64("line").alias("hash"), words.alias("words")).dropDuplicates(["doc", "at"])
    runs = repeated_runs(lines, min_lines, min_words)
    # As a table of its own, so that Spark can split the join of a run that many documents share.
    first = staged(runs.groupBy("length", "rank").agg(F.min(F.struct("doc", "at")).alias("first")), "first-runs")
    later = runs.join(first, ["length", "rank"]).where(F.struct("doc", "at") != F.col("first"))
    places = later.select("doc", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("at"))
    removed = places.groupBy("doc").agg(F.collect_set("at").alias(f"{result}_at")).withColumnRenamed("doc", f"{result}_doc")
    joined = docs.join(removed, key == F.col(f"{result}_doc"), "left")
    removing = F.arrow_udf(_without_lines, "text string, n_lines long, n_removed long")
    return joined.withColumn(result, removing(text_of(text_col), F.col(f"{result}_at"))).drop(f"{result}_at", f"{result}_doc")


def line_deduplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its lines counted, the number removed and the text that is left."""
    return without_repeated_lines(documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id", "lines.n_lines", "lines.n_removed", "lines.text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the text that is left of them; one that loses all its lines goes. Null texts stay null."""
    result = free_name(docs, "line_result")
    df = without_repeated_lines(docs, result=result).where(f"{result}.n_removed < {result}.n_lines or {result}.n_lines = 0")
    text = F.when(F.col("text").isNotNull(), F.col(f"{result}.text"))
    return df.withColumns({"text": text, "n_chars": F.char_length(text).cast("long")}).select(*docs.columns)
