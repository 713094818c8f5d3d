"""How likely a text is, by a model of word pairs learned from the whole corpus."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.language import held_out
from arenaflow.llm.tables import documents, staged, text_of

#: Bytes of text in a block. Blocks hold whole texts, so a longer text is a block of its own.
BLOCK_BYTES = 5 << 20
#: Tokens of the corpus for each task that adds up counts.
BUCKET_TOKENS = 2_000_000
#: The token that ends a text, and so also stands before its first word. It has a space and can't be a word.
END = 0
END_NAME = b" "


def _packed(values: np.ndarray) -> bytes:
    return zlib.compress(values.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), kind)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of all texts in a row, the number of tokens of each text, and a hash for each token number.

    Words are lower-cased (A-Z only) and parted by ASCII white space; each text has one END token after them.
    """
    found = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    text_at, words = pc.list_parent_indices(found), pc.list_flatten(found)
    filled = pc.greater(pc.binary_length(words), 0)
    words, text_at = words.filter(filled).dictionary_encode(), text_at.filter(filled).to_numpy()
    lengths = np.bincount(text_at, minlength=len(texts)) + 1
    tokens = np.full(lengths.sum(), END, np.int64)
    tokens[np.arange(len(text_at)) + text_at] = words.indices.to_numpy() + 1
    names = [END_NAME, *words.dictionary.cast(pa.binary()).to_pylist()]
    return tokens, lengths, np.array([xxhash.xxh3_64_intdigest(name) for name in names], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


class Grams:
    """The distinct words and word pairs of a block, each with a 64-bit key: even for words, odd for pairs."""

    def __init__(self, tokens: np.ndarray, hashes: np.ndarray):
        self.size = len(hashes)
        # Texts follow each other, so the token before a text's first word is the END of the text before.
        self.before = np.concatenate([[END], tokens[:-1]])
        self.codes = self.before * self.size + tokens
        self.pairs = np.unique(self.codes)
        first, second = np.divmod(self.pairs, self.size)
        pair_keys = _mixed(hashes[first] * np.uint64(0x9E3779B97F4A7C15) + hashes[second]) | np.uint64(1)
        self.keys, self.at = np.unique(np.concatenate([hashes & ~np.uint64(1), pair_keys]), return_inverse=True)

    def counts(self, tokens: np.ndarray, learned: np.ndarray) -> np.ndarray:
        """How often each key occurs at the ``learned`` places."""
        words = np.bincount(tokens[learned], minlength=self.size)
        pairs = np.bincount(np.searchsorted(self.pairs, self.codes[learned]), minlength=len(self.pairs))
        return np.bincount(self.at, np.concatenate([words, pairs]), len(self.keys)).astype(np.int64)


@dataclass
class BackoffAutomaton:
    """A smoothed model of word pairs, as far as the texts of one block can reach it.

    Each word is a state. Its arcs are the words seen after it, with their log probability; for any other word the
    failure arc leads, at a cost, to the state without a past, which has an arc for every word.
    """

    arcs: dict[int, float]
    failures: list[float]
    words: list[float]

    @classmethod
    def build(cls, pairs: np.ndarray, pair_counts: np.ndarray, word_counts: np.ndarray, chances: np.ndarray, prior: float) -> BackoffAutomaton:
        """Each state's chances are its counts plus ``prior`` times the chances of the words alone, made to add up to 1."""
        seen = pair_counts > 0
        first, second = np.divmod(pairs[seen], len(word_counts))
        after = np.log10((pair_counts[seen] + prior * chances[second]) / (word_counts[first] + prior))
        return cls(dict(zip(pairs[seen].tolist(), after.tolist(), strict=True)),
                   np.log10(prior / (word_counts + prior)).tolist(), np.log10(chances).tolist())

    def score(self, tokens: list[int]) -> float:
        """The log10 probability of a text's tokens, read from left to right."""
        arcs, failures, words, size = self.arcs, self.failures, self.words, len(self.words)
        total, state = 0.0, END
        for token in tokens:
            step = arcs.get(state * size + token)
            total += failures[state] + words[token] if step is None else step
            state = token
        return total


def token_blocks(docs: DataFrame, id_col: str, text_col: str, learn_col: str) -> DataFrame:
    """Blocks of whole texts as token numbers, with the hash of each number."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, count = [], 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                held.append(part)
                size += pc.sum(pc.binary_length(part.column(1))).as_py() or 0
                if size >= BLOCK_BYTES:
                    yield block(held, count)
                    held, size, count = [], 0, count + 1
        if held:
            yield block(held, count)

    def block(held: list[pa.RecordBatch], count: int) -> pa.RecordBatch:
        rows = pa.concat_batches(held)
        tokens, lengths, hashes = tokens_of(rows.column(1))
        learned = np.repeat(rows.column(2).to_numpy(zero_copy_only=False), lengths).sum()
        return pa.RecordBatch.from_pylist([{
            "block": (TaskContext.get().partitionId() << 32) + count, "ids": rows.column(0), "learned": rows.column(2), "lengths": lengths,
            "tokens": _packed(tokens.astype(np.int32)), "hashes": hashes.tobytes(), "n_tokens": len(tokens), "n_learned": learned,
        }], pa.schema([("block", pa.int64()), ("ids", pa.list_(rows.column(0).type)), ("learned", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())),
                       ("tokens", pa.binary()), ("hashes", pa.binary()), ("n_tokens", pa.int64()), ("n_learned", pa.int64())]))

    return docs.select(id_col, text_of(text_col), F.coalesce(learn_col, F.lit(False))).mapInArrow(cut, (
        f"block long, ids array<{id_type}>, learned array<boolean>, lengths array<long>, tokens binary, hashes binary, n_tokens long, n_learned long"))


def corpus_counts(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block and bucket of keys, how often the block's words and pairs of that bucket are learned from in all blocks.

    ``totals`` follows the order of the keys. ``new_words`` adds up to the number of different words learned from.
    """
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = _unpacked(row["tokens"], np.int32).astype(np.int64)
                grams = Grams(tokens, np.frombuffer(row["hashes"], np.uint64))
                counts = grams.counts(tokens, np.repeat(np.array(row["learned"], bool), row["lengths"]))
                edges = np.searchsorted((grams.keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
                found = [(row["block"], i, grams.keys[a:b].tobytes(), _packed(counts[a:b]))
                         for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["block", "bucket", "keys", "counts"])

    def added(rows: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in rows.column("keys").to_pylist()]
        counts = np.concatenate([_unpacked(c, np.int64) for c in rows.column("counts").to_pylist()])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, at, counts)
        words = int(((distinct & np.uint64(1) == 0) & (totals > 0)).sum())
        parts = np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"block": rows.column("block"), "bucket": rows.column("bucket"), "totals": [_packed(part) for part in parts],
                         "new_words": [words] + [0] * (len(keys) - 1)})

    requests = blocks.select("block", "learned", "lengths", "tokens", "hashes").mapInArrow(asked, "block long, bucket long, keys binary, counts binary")
    return requests.groupBy("bucket").applyInArrow(added, "block long, bucket long, totals binary, new_words long")


def text_scores(docs: DataFrame, learn_col: str, *, id_col: str = "doc_id", text_col: str = "text", prior: float = 30.0) -> DataFrame:
    """For every text its log10 probability ``score``, by a model learned from the texts where ``learn_col`` is true.

    Beside it stand the number of tokens (words and one end), of those that the model knows, of all tokens learned
    from, and ``base_score``, by the frequency of single words alone. The model is as large as the corpus makes it and
    is nowhere held whole: blocks of texts ask for the counts of the words and pairs they contain, these are added
    up by key, and each block builds the part of the automaton that its texts can reach. ``prior`` is how
    many observations the frequencies of single words are worth after a given word.

    Null texts count as empty, null marks as false. Ids may be null or repeated; each row is scored. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    blocks = staged(token_blocks(docs, id_col, text_col, learn_col), "token-blocks")
    size = blocks.agg(F.sum("n_tokens").alias("all"), F.sum("n_learned").alias("learned")).first()
    counts = staged(corpus_counts(blocks, -(-(size["all"] or 1) // BUCKET_TOKENS)), "corpus-counts")
    train_tokens = size["learned"] or 0
    different = counts.agg(F.sum("new_words")).first()[0] or 0

    def scored(block: pa.Table, found: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        tokens = _unpacked(row["tokens"], np.int32).astype(np.int64)
        grams = Grams(tokens, np.frombuffer(row["hashes"], np.uint64))
        totals = np.concatenate([_unpacked(t, np.int64) for t in found.sort_by("bucket").column("totals").to_pylist()])[grams.at]
        words, pairs = totals[:grams.size], totals[grams.size:]
        chances = (words + 1) / (train_tokens + different + 1)
        automaton = BackoffAutomaton.build(grams.pairs, pairs, words, chances, prior)
        starts = np.cumsum([0, *row["lengths"]])
        return pa.table({
            "doc_id": block.column("ids").combine_chunks().flatten(), "n_tokens": row["lengths"],
            "n_known": np.add.reduceat((words > 0)[tokens], starts[:-1], dtype=np.int64),
            "train_tokens": np.full(len(starts) - 1, train_tokens),
            "base_score": np.add.reduceat(np.log10(chances)[tokens], starts[:-1]),
            "score": [automaton.score(tokens[a:b].tolist()) for a, b in zip(starts, starts[1:])],
        })

    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        scored, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def corpus_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of every document, by a model of six sevenths of them."""
    docs = documents(spark, sf_dir).select("doc_id", "text", (~held_out(2, 7)).alias("learned"))
    scores = text_scores(docs, "learned")
    return scores.select("doc_id", held_out(2, 7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
