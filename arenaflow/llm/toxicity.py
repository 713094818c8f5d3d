"""Toxicity scores by logistic regression over hashed word sequences, learned with FTRL-proximal updates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.language import held_out
from arenaflow.llm.tables import documents, labels, text_of

SLOTS = 1 << 20
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
PLAIN = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def features(text: str) -> np.ndarray:
    """Slots of the text's words, of pairs of neighbours, and of pairs with one word between them, each once."""
    words = np.array([crc32(w) for w in text.encode().translate(PLAIN).split()], np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    pairs = words[:-1] * factor + words[1:]
    skips = (words[:-2] * factor + words[2:]) * np.uint64(3)
    return np.unique(((np.concatenate([words, pairs, skips]) * factor) >> np.uint64(44)).astype(np.int32))


@dataclass(frozen=True)
class ToxicityModel:
    """The weights that are not zero, by slot, and the offset."""

    slots: np.ndarray
    weights: np.ndarray
    offset: float

    @classmethod
    def fit(cls, rows: list[np.ndarray], toxic: np.ndarray, *, rate: float = 1.0, l1: float = 4.0, l2: float = 1.0, rounds: int = 4) -> ToxicityModel:
        """FTRL-proximal: each slot has its own falling rate, and stays zero until its evidence exceeds ``l1``."""
        z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

        def weight(at: np.ndarray) -> np.ndarray:
            zs = z[at]
            return np.where(np.abs(zs) <= np.where(at == SLOTS, 0, l1), 0, (np.sign(zs) * l1 * (at != SLOTS) - zs) / ((1 + np.sqrt(n[at])) / rate + l2))

        rows = [np.append(slots, SLOTS) for slots in rows]  # the last slot is the offset
        for _ in range(rounds):
            for at, y in zip(rows, toxic, strict=True):
                w = weight(at)
                error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
                z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / rate * w
                n[at] += error * error
        every = weight(np.arange(SLOTS + 1))
        kept = np.flatnonzero(every[:-1])
        return cls(kept.astype(np.int32), every[kept].astype(np.float32), float(every[-1]))

    def dense(self) -> np.ndarray:
        out = np.zeros(SLOTS, np.float32)
        out[self.slots] = self.weights
        return out


def learn_toxicity(docs: DataFrame, marks: DataFrame, *, sample: int = 8_000) -> ToxicityModel:
    """A model from at most ``sample`` labelled documents, taken in the order of a hash of their id.

    A document marked more than once is toxic if any mark says so. Without marks every score is 0.5.
    """
    marked = marks.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(chosen), "doc_id")

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py()).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic").cast(pa.int32()), pa.array(found, pa.binary())],
                                             names=["doc_id", "toxic", "slots"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(sparse, f"doc_id {id_type}, toxic int, slots binary").toArrow().sort_by("doc_id")
    return ToxicityModel.fit([np.frombuffer(s, np.int32) for s in found.column("slots").to_pylist()], found.column("toxic").to_numpy())


def toxicity(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text", result: str = "toxicity") -> DataFrame:
    """``docs`` with ``result``, how likely the whole text is toxic (0 to 1).

    Null texts count as empty and get the score of a text without words. Rows and other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, offset = shared.value.dense(), shared.value.offset
        for texts in batches:
            sums = np.array([offset + weights[features(text.as_py())].sum() for text in texts])
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return docs.withColumn(result, F.arrow_udf(score, "double")(text_of(text_col)))


def toxicity_scores(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document, learned from the labels of three quarters of them."""
    docs = documents(spark, sf_dir).select("doc_id", "text", held_out(2, 4).alias("held_out"))
    marks = labels(spark, sf_dir).where(~held_out(2, 4))
    scored = toxicity(docs, learn_toxicity(docs, marks), result="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
