"""Near-duplicate detection by SimHash fingerprints in a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.components import connected
from arenaflow.llm.tables import document_key, documents, free_name, staged, text_of

FANOUT = 8


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash: a bit is set if it is in over half of the hashes of the text's word shingles.

    Words are separated by ASCII white space and compared with A-Z lower-cased. A text
    with fewer words than ``shingle`` is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashed = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts, ends[size - 1 :])], "<u8")
    ones = np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashed), bitorder="little").view("<u8")[0])


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Place of each 64-bit value in the order of the Gray code, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits ^ (bits >> np.uint64(shift))
    return bits


class GrayIndex:
    """Fingerprints sorted by group and Gray rank, with the bit patterns that neighbours share above them.

    Each node stands for up to ``FANOUT`` nodes below it and holds the bits in which all of
    its fingerprints agree. A search adds up the differences in the bits that each level
    newly fixes, and drops a node with all below it once they exceed the limit.
    """

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        self.order = np.lexsort((gray_rank(prints), groups))
        self.prints, groups = prints[self.order], groups[self.order]
        self.group_end = np.searchsorted(groups, groups, side="right")
        self.levels = [(self.prints, np.zeros_like(self.prints))]  # a pattern and its open bits
        while len(self.levels[-1][0]) > FANOUT:
            pattern, loose = self.levels[-1]
            at = np.arange(0, len(pattern), FANOUT)
            first = pattern[at]
            differing = (pattern ^ np.repeat(first, FANOUT)[: len(pattern)]) | loose
            self.levels.append((first, np.bitwise_or.reduceat(differing, at)))

    def links(self, limit: int, block: int = 4096) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of input rows of one group at most ``limit`` bits apart that connect all such rows.

        Where a node's rows are all within the limit of the sought one and of each other, one pair stands for them.
        """
        asking = np.flatnonzero(self.group_end > np.arange(len(self.prints)) + 1)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for begin in range(0, len(asking), block):
            ask = asking[begin : begin + block]
            top = len(self.levels[-1][0])
            query, node = np.repeat(ask, top), np.tile(np.arange(top), len(ask))
            apart, fixed = np.zeros(len(query), np.int64), np.zeros(len(query), np.uint64)
            for level in range(len(self.levels) - 1, -1, -1):
                pattern, loose = self.levels[level]
                width = FANOUT**level
                low, high = np.maximum(node * width, query + 1), np.minimum((node + 1) * width, self.group_end[query])
                new = ~loose[node] & ~fixed
                apart = apart + np.bitwise_count((self.prints[query] ^ pattern[node]) & new)
                near = (low < high) & (apart <= limit)
                whole = near & (apart + np.bitwise_count(loose[node]) <= limit)
                found.append((query[whole], low[whole]))
                near &= ~whole
                query, node, apart, fixed = query[near], node[near], apart[near], ~loose[node[near]]
                if level:
                    below = len(self.levels[level - 1][0])
                    query, apart, fixed = (np.repeat(x, FANOUT) for x in (query, apart, fixed))
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    real = node < below
                    query, node, apart, fixed = query[real], node[real], apart[real], fixed[real]
        a, b = (np.concatenate(x) for x in zip(*found))
        return self.order[a], self.order[b]


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least row that each of ``n`` rows is connected with by the pairs ``a``, ``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _search_keys(bits: Column) -> Column:
    """Sixteen keys of which fingerprints at most 3 bits apart share at least one.

    Three differences leave one of four 16-bit parts untouched, and then one of four
    12-bit parts of the rest. A key is the place and content of both.
    """
    keys = []
    for band in range(4):
        turned = bits if not band else F.shiftleft(bits, 16 * band).bitwiseOR(F.shiftrightunsigned(bits, 64 - 16 * band))
        head = F.shiftrightunsigned(turned, 48)
        for part in range(4):
            piece = F.shiftrightunsigned(turned, 12 * part).bitwiseAND(F.lit(0xFFF))
            keys.append(F.shiftleft(head, 12).bitwiseOR(piece).bitwiseOR(F.lit((4 * band + part) << 28)))
    return F.array(*keys)


def near_links(prints: DataFrame, limit: int = 3) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in column ``bits`` at most ``limit`` (up to 3) bits apart."""
    if not 0 <= limit <= 3:
        raise ValueError("fingerprints are found at up to 3 differing bits")
    keyed = prints.select(F.explode(_search_keys(F.col("bits"))).alias("key"), "bits")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            a, b = GrayIndex(keys, bits.view(np.uint64)).links(limit)
            root = local_roots(len(bits), a, b)
            child = np.flatnonzero(root != np.arange(len(bits)))
            return pa.RecordBatch.from_arrays([pa.array(bits[child]), pa.array(bits[root[child]])], names=["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:  # sorted by key; a key may go on in the next batch
            keys, bits = (batch.column(i).to_numpy() for i in range(2))
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))
            held.append((keys[:cut], bits[:cut]))
            if cut and sum(len(k) for k, _ in held) >= 100_000:
                yield linked(*(np.concatenate(x) for x in zip(*held)))
                held = []
            held.append((keys[cut:], bits[cut:]))
        if held:
            yield linked(*(np.concatenate(x) for x in zip(*held)))

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    limit: int = 3) -> DataFrame:
    """Fingerprint and component of each document; components join fingerprints at most ``limit`` bits apart.

    ``component_id`` is the smallest id that links lead to, the document's own included. Null
    texts count as empty; all texts without words share fingerprint 0. Rows with a null id take part
    and get the component of the others. Repeated rows stay, and other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], names=[id_col, "bits"])

    rows = staged(docs.select(F.col(id_col), text_of(text_col).cast("binary")).mapInArrow(prints, f"{id_col} {id_type}, bits long"), "simhash")
    classes = rows.groupBy("bits").agg(F.min(id_col).alias("least"))
    roots = connected(near_links(classes.select("bits"), limit))
    placed = classes.join(roots.select(F.col("node").alias("bits"), "root"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    placed = placed.join(least, "root").select("bits", "component_id")
    return rows.join(placed, "bits").select(id_col, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(documents(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without near duplicates, and of each group the one with the smallest id, with all their columns.

    Texts without words, null ones included, are near duplicates of each other. Null ids come last.
    """
    name = free_name(docs, "near_key")
    key = F.struct(F.col("doc_id").isNull().alias("missing"), document_key().alias("document")).alias(name)
    groups = near_duplicates(docs.select(key, "text"), id_col=name)
    kept = groups.where(F.col(name) == F.col("component_id")).select(name)
    return docs.withColumn(name, key).join(kept, name, "left_semi").dropDuplicates([name]).select(*docs.columns)
