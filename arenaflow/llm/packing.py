"""Packing token sequences into windows of fixed length by best-fit decreasing."""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.tables import documents, text_of
from arenaflow.llm.wordcache import ByteLevelWords, WordCache

PIECES = "{id} {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class OpenWindows:
    """Open windows in a segment tree over their remaining capacity."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, free: int, window: int) -> None:
        self.by_free[free].append(window)
        self._add(free, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) with the least capacity of at least ``length``."""
        count, node = self.count, length + self.leaves
        while not count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
            if node == 2 * self.leaves:
                return None
        while node < self.leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        free = node - self.leaves
        window = self.by_free[free].pop()
        self._add(free, -1)
        return free, window


def pack_lengths(lengths: list[int], window: int, slack: int) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (document, start, length) that cover every token once.

    Full windows are cut from overlong documents first; the remainders go, longest
    first, to the tightest open window. Windows left with more than ``slack`` free
    places are laid end to end and cut anew into full windows, and the last rest into
    powers of two, so that it needs no padding.
    """
    full, rests = [], []
    for doc, length in enumerate(lengths):
        whole = length - length % window
        full += [[(doc, start, window)] for start in range(0, whole, window)]
        if length > whole:
            rests.append((length - whole, doc, whole))
    rests.sort(key=lambda r: -r[0])
    open_windows, packed = OpenWindows(window), []
    for length, doc, start in rests:
        found = open_windows.take_tightest(length)
        if found is None:
            found = window, len(packed)
            packed.append([])
        free, number = found
        packed[number].append((doc, start, length))
        if free > length:
            open_windows.put(free - length, number)
    loose = {w for free in range(slack + 1, window) for w in open_windows.by_free[free]}
    full += [pieces for number, pieces in enumerate(packed) if number not in loose]
    left = sum(length for number in loose for _, _, length in packed[number])
    target, current, filled = min(window, 1 << max(0, left.bit_length() - 1)), [], 0
    for doc, start, length in (piece for number in sorted(loose) for piece in packed[number]):
        while length:
            part = min(length, target - filled)
            current.append((doc, start, part))
            start, length, filled, left = start + part, length - part, filled + part, left - part
            if filled == target:
                full.append(current)
                target, current, filled = min(window, 1 << max(0, left.bit_length() - 1)), [], 0
    return full


def pack_ids(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def lowered(text: str) -> str:
    """Lower case where the tokenizer would do the same; capital sigma and special strings depend on their surroundings."""
    return text if "<|" in text or "Σ" in text else text.lower()


class WordTokenizer:
    """Ids of whole texts for a tokenizer that drops white space, as little-endian 32-bit integers."""

    def __init__(self, path: str):
        self.words = ByteLevelWords(path)
        self.cache = WordCache(self._encode)

    def _encode(self, word: str) -> bytes:
        return pack_ids(self.words.word(word) if word == word.lower() else self.words.whole(word))

    def ids(self, text: str) -> bytes:
        # Only Python takes the first four for white space, and İ becomes two characters in lower case.
        if any(c in text for c in "\x1c\x1d\x1e\x1fİ"):
            return pack_ids(self.words.whole(text))
        return b"".join(map(self.cache.__getitem__, lowered(text).split()))


def pack_documents(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 4096, end_id: int = 2, slack: int = 32, block_tokens: int = 4_000_000) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in which training sequence.

    Each task tokenizes its documents and packs them in blocks of about
    ``block_tokens`` tokens, so nothing is shuffled and memory stays bounded. A null
    or empty text is a document of one end token. A null id stays null, repeated rows are packed once
    each, and other columns are ignored. No rows give no pieces.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), text_of(text_col).alias("text"))
    end = pack_ids([end_id])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, number = WordTokenizer(tokenizer_path), TaskContext.get().partitionId() << 40
        keys, ids, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal number
            lengths = [len(x) // 4 for x in ids]
            out = []
            for pieces in pack_lengths(lengths, window, slack):
                offset = 0
                for doc, start, length in pieces:
                    out.append((keys[doc], start, length, lengths[doc], number, offset, ids[doc][4 * start : 4 * (start + length)]))
                    offset += length
                number += 1
            for at in range(0, len(out), 2000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out[at : at + 2000]), types)], names=names)

        types = None
        for batch in batches:
            types = [batch.schema.field(0).type, *[pa.int64()] * 5, pa.binary()]
            names = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(key)
                ids.append(tokenizer.ids(text.as_py()) + end)
                held += len(ids[-1]) // 4
                if held >= block_tokens:
                    yield from flush()
                    keys, ids, held = [], [], 0
        if ids:
            yield from flush()

    return rows.mapInArrow(pack, PIECES.format(id=id_col, id_type=id_type))


def pack_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` packed into training sequences of at most 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum of each piece's ids."""
    pieces = pack_corpus(spark, documents(spark, sf_dir), sf_dir)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
