"""Language identification: first the language's family, then the language within it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.llm.tables import documents, fold, text_of

#: Families by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "fy", "yi"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc", "la"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"],
    "baltic": ["lt", "lv"],
    "celtic": ["ga", "gd", "cy", "br"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz", "ky", "tk"],
    "indo-aryan": ["hi", "ur", "bn", "pa", "gu", "mr", "ne", "si"],
    "dravidian": ["ta", "te", "kn", "ml"],
    "iranian": ["fa", "ku", "ps", "tg"],
    "semitic": ["ar", "he", "mt", "am"],
    "malayic": ["id", "ms", "jv", "tl"],
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}
UNDETERMINED = "und"
DIMENSIONS = 2048


def profile(text: str) -> np.ndarray:
    """Square roots of the shares of the text's hashed strings of one to three bytes."""
    data = np.frombuffer(text.encode().lower(), np.uint8).astype(np.uint32)
    counts = np.zeros(DIMENSIONS)
    code = np.zeros(len(data), np.uint32)
    for size in range(1, 4):
        if len(data) >= size:
            code = code[: len(data) - size + 1] * np.uint32(257) + data[size - 1 :] + np.uint32(1)
            counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(21), minlength=DIMENSIONS)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, ridge: float = 1e-4, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine with squared hinge loss, by accelerated gradients.

    Both classes weigh the same, however many rows they have.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    middle = share @ x
    x = np.column_stack([x - middle, np.full(len(x), 0.1, np.float32)])
    step = 1 / (2 * float(np.linalg.norm(x * np.sqrt(share)[:, None], "fro")) ** 2 + ridge)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (ridge * ahead - 2 * (share * y * short) @ x)
        w, ahead = new, new + i / (i + 3) * (new - w)
    return w[:-1], float(0.1 * w[-1] - middle @ w[:-1])


@dataclass(frozen=True)
class Duels:
    """One-versus-one machines among ``names``: weights of shape (pairs, dimensions) and offsets."""

    names: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Duels:
        names = sorted(set(labels))
        fitted = [fit_svm(x[(mine := labels == a) | (labels == b)], mine[mine | (labels == b)]) for a, b in combinations(names, 2)]
        return cls(names, np.array([w for w, _ in fitted]).reshape(-1, DIMENSIONS), np.array([b for _, b in fitted]))

    def winner(self, x: np.ndarray) -> tuple[str, float]:
        """The name with the most duels won and, for its closest duel, how sure it is (0 to 1)."""
        if len(self.names) == 1:
            return self.names[0], 1.0
        sure = 1 / (1 + np.exp(-4 * (self.weights @ x + self.offsets)))
        rivals: dict[str, list[float]] = {name: [] for name in self.names}
        for (a, b), p in zip(combinations(self.names, 2), sure, strict=True):
            rivals[a].append(float(p))
            rivals[b].append(float(1 - p))
        best = max(self.names, key=lambda n: (sum(p > 0.5 for p in rivals[n]), sum(rivals[n])))
        return best, min(rivals[best])


@dataclass(frozen=True)
class LanguageModel:
    """Tells families apart, and then the languages of each."""

    families: Duels | None
    languages: dict[str, Duels]

    @classmethod
    def fit(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        families = np.array([FAMILY_OF.get(language, language) for language in languages])
        if not len(x):
            return cls(None, {})
        return cls(Duels.fit(x, families), {f: Duels.fit(x[families == f], languages[families == f]) for f in set(families)})

    def predict(self, text: str) -> tuple[str, float]:
        if self.families is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        x = profile(text)
        family, sure = self.families.winner(x)
        language, within = self.languages[family].winner(x)
        return language, sure * within


def learn_languages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    per_language: int = 800) -> LanguageModel:
    """A model from at most ``per_language`` documents of each language, taken in the order of a hash of their id."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    order = Window.partitionBy("lang").orderBy("h", "id")
    chosen = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("h"))
    chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("id", "lang").distinct()
    rows = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), text_of(text_col).alias("text")).join(F.broadcast(chosen), ["id", "lang"])

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profile(text.as_py()).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.binary())], names=["lang", "profile"])

    sample = rows.mapInArrow(profiles, "lang string, profile binary").toArrow()
    x = np.frombuffer(b"".join(sample.column("profile").to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    return LanguageModel.fit(x, np.array(sample.column("lang").to_pylist(), object))


def with_language(docs: DataFrame, model: LanguageModel, *, text_col: str = "text", result: str = "language") -> DataFrame:
    """``docs`` with a struct ``result`` of the predicted ``lang`` and a ``score`` from 0 to 1, from the whole text alone.

    Texts that are null or have no letter are ``und`` with score 0, as is every text if there was nothing
    to learn from. Rows and other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text) for text in texts.to_pylist()]
        return pa.array([{"lang": lang, "score": score} for lang, score in found], pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return docs.withColumn(result, F.arrow_udf(predict, "lang string, score double")(text_of(text_col)))


def held_out(remainder: int, folds: int) -> Column:
    return F.coalesce(fold("doc_id", folds) == remainder, F.lit(False))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those whose language is known."""
    docs = documents(spark, sf_dir).withColumn("held_out", held_out(1, 3))
    model = learn_languages(docs.where("not held_out"))
    found = with_language(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")
