"""Token counts kept in a cache by content and tokenizer digests."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.sieve import RepeatFilter
from arenaflow.llm.tables import documents, staged, text_of
from arenaflow.llm.wordcache import ByteLevelWords, WordCache
from arenaflow.sinks.workspace import run_folder
from arenaflow.sources.tables import path_exists

CACHE = "digest string, tokenizer string, n_tokens long"

#: Words with the white space that belongs to them: one space, a run before a word, a run at the end, or one other character.
WORDS = re.compile(r"(?: |[ \t\r\n]{2,})?[^ \t\r\n]+|[ \t\r\n]+\Z|[ \t\r\n]")
#: White space that WORDS takes for letters; a text that has it is encoded as a whole.
ODD_SPACE = re.compile(r"[^\S \t\r\n]")
WHOLE = -(1 << 50)


class TokenCounter:
    """Counts the ids that a byte-level tokenizer gives for a text."""

    def __init__(self, path: str):
        self.words = ByteLevelWords(path)
        self.cache = WordCache(lambda word: WHOLE if ODD_SPACE.search(word) else len(self.words.word(word)))

    def count(self, text: str) -> int:
        found = sum(map(self.cache.__getitem__, WORDS.findall(text)))
        return found if found >= 0 else len(self.words.whole(text))


def tokenizer_digest(path: str) -> str:
    """Identifies the tokenizer's version by the content of its file."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def _counted(texts: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_path)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column(1)]
            columns = [batch.column(0), pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["digest", "tokenizer", "n_tokens"])

    return texts.mapInArrow(count, CACHE)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The number of tokens of every document, by way of the counts stored in ``cache_dir``.

    Texts are known by their digest. Those that the cache lacks for this tokenizer are
    encoded once each and appended. A Bloom filter over the digests of the documents
    and the cache tells which texts are certainly new and single: they are encoded
    where they are read, and only the others are shuffled. Null texts count as empty,
    repeated rows get equal counts, null ids stay, and other columns are ignored.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer_path)
    text = text_of(text_col)
    digest = F.sha2(text, 256).alias("digest")
    rows = staged(docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), digest), "token-counts")
    known = spark.createDataFrame([], CACHE)
    if path_exists(spark, cache_dir):
        known = spark.read.schema(CACHE).parquet(cache_dir).where(F.col("tokenizer") == version).dropDuplicates(["digest"])
    repeats = RepeatFilter(rows.select("digest").union(known.select("digest")).select(F.xxhash64("digest")))
    texts = docs.select(digest, text.alias("text")).withColumn("h", F.xxhash64("digest"))
    texts = repeats.flagged(texts, "h", "maybe")
    single = texts.where("not maybe").select("digest", "text")
    misses = texts.where("maybe").select("digest", "text").join(known.select("digest"), "digest", "left_anti").dropDuplicates(["digest"])
    for new in (single, misses):
        _counted(new, tokenizer_path, version).write.mode("append").parquet(cache_dir)
    counts = spark.read.schema(CACHE).parquet(cache_dir).where(F.col("tokenizer") == version)
    # As a table of its own, so that Spark can split the join of a text with many copies.
    counts = staged(counts.groupBy("digest").agg(F.first("n_tokens").alias("n_tokens")), "distinct-counts")
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def token_counts(spark: SparkSession, sf_dir: str, context: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(documents(spark, sf_dir), path, run_folder(spark, "token-count-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > context)
