"""Encoding and decoding with merge-type sentence pieces."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.packing import pack_ids
from arenaflow.llm.tables import documents, text_of
from arenaflow.llm.wordcache import WordCache

SPACE = "▁"


class PieceMerger:
    """Merges the characters of a text into pieces by an agenda of adjacent pairs, best score first."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in ids if library.is_byte(i)}
        self.pieces = {library.id_to_piece(i): (-library.get_score(i), i) for i in ids
                       if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        if any(b in (SPACE, "\n") and a != b or a == "\n" or a.isalpha() and b in ".," for p in self.pieces for a, b in pairwise(p)):
            raise ValueError("this vocabulary has pieces that cross word ends, so words can't be encoded on their own")

    def merge(self, text: str) -> list[int]:
        """Ids of ``text``; among pairs of equal score the leftmost merges first."""
        parts, pieces, n = list(text), self.pieces, len(text)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(p[0], i, text[i : i + 2]) for i in range(n - 1) if (p := pieces.get(text[i : i + 2]))]
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            right = after[left] if parts[left] else n
            if right >= n or len(parts[left]) + len(parts[right]) != len(piece):
                continue  # one of the two has merged with another since
            parts[left], parts[right] = piece, ""
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                if found := pieces.get(joined := piece + parts[following]):
                    heappush(agenda, (found[0], left, joined))
            if (leading := before[left]) >= 0 and (found := pieces.get(joined := parts[leading] + piece)):
                heappush(agenda, (found[0], leading, joined))
        ids: list[int] = []
        for part in filter(None, parts):
            found = pieces.get(part)
            ids += [found[1]] if found else [self.bytes[b] for b in part.encode()]
        return ids


class PieceEncoder:
    """Encodes whole texts word by word, and checks the words new in each batch against the library."""

    WORDS = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def __init__(self, path: str):
        self.merger = PieceMerger(path)
        self.new: dict[str, list[int]] = {}
        self.corrected: dict[str, list[int]] = {}
        self.cache = WordCache(self._encode)
        self.begin, self.end = pack_ids([self.merger.library.bos_id()]), pack_ids([self.merger.library.eos_id()])

    def _encode(self, word: str) -> bytes:
        ids = self.corrected.get(word) or self.merger.merge(word)
        self.new[word] = ids
        return pack_ids(ids)

    def _ids(self, text: str) -> bytes:
        words = self.WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return b"".join([self.begin, *map(self.cache.__getitem__, words), self.end])

    def _agrees(self) -> bool:
        """Whether the library gives the same ids for all new words; if not, its ids count from now on."""
        words, self.new = self.new, {}
        # A line break never merges, so it shields the word from the space that the library puts first.
        expected = self.merger.library.encode(["\n" + w for w in words], num_threads=1)
        wrong = {w: e[2:] for (w, ids), e in zip(words.items(), expected, strict=True) if e[2:] != ids}
        if wrong:
            self.corrected |= wrong
            self.cache.clear()
        return not wrong

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with begin and end ids, as little-endian 32-bit integers."""
        found = [self._ids(text) for text in texts]
        while not self._agrees():
            found = [self._ids(text) for text in texts]
        return found

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.merger.library.decode([np.frombuffer(x, "<u4").tolist() for x in ids], num_threads=1)


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker, kept with its words from one task to the next."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                  batch: int = 256) -> DataFrame:
    """For each document the piece ids of its whole text and the text that they decode to.

    ``ids`` holds little-endian 32-bit integers, begin and end ids included. Null texts
    count as empty and give just those two. Null ids and repeated rows stay as they
    are, and other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(model_path)
        for rows in batches:
            for at in range(0, rows.num_rows, batch):
                part = rows.slice(at, batch)
                ids = encoder.encode(part.column(1).to_pylist())
                columns = [part.column(0), pa.array(ids, pa.binary()), pa.array(encoder.decode(ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "ids", "decoded"])

    return docs.select(F.col(id_col), text_of(text_col)).mapInArrow(run, f"{id_col} {id_type}, ids binary, decoded string")


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text decoded from them."""
    coded = encode_pieces(documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
