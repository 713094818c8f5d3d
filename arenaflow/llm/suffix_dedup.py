"""Removing long repeated strings, found by building a Burrows-Wheeler transform column by column."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.tables import documents, staged, text_of

#: Length of the strings that anchor a window, and the odd factors that mix their hashes.
GRAM = 32
MIX, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
#: Bytes of a text hashed at a time; places in a chunk fit in 24 bits.
CHUNK = 1 << 23
PLACE = np.uint64((1 << 24) - 1)
#: Places of one anchor up to which one task compares what surrounds them.
CROWD = 100_000


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * MIX + right) * SPREAD
    return mixed ^ (mixed >> np.uint64(31))


def anchors(text: bytes, window: int) -> np.ndarray:
    """Anchors of all windows of ``window`` bytes: rows (hash, content, place).

    A window's anchor is the string of ``GRAM`` bytes in it with the least hash. One row stands for the
    neighbouring windows with one anchor. Equal windows have equal anchors at equal places in them. ``content``
    is a hash of all bytes of these windows. ``place`` packs where the anchor is, how far before it the first
    window starts (8 bits) and how much later the last one does (8 bits), and sorts by the first.
    """
    found = [np.empty((3, 0), np.int64)]
    width = window - GRAM + 1
    for begin in range(0, max(0, len(text) - window + 1), CHUNK):
        part = np.frombuffer(text, np.uint8, min(CHUNK + window - 1, len(text) - begin), begin)
        grams = (part.astype(np.uint64) + np.uint64(1)) * MIX
        size = 1
        while size < GRAM:
            grams = _joined(grams[:-size], grams[size:])
            size *= 2
        least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while size < width:
            step = min(size, width - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        at = (least & PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        last = np.append(first[1:], len(at)) - 1
        at = at[first]
        content = (at - first).astype(np.uint64) * MIX + (last - first).astype(np.uint64)
        for offset in range(0, 2 * window, GRAM):
            content = _joined(content, grams[np.minimum(first + offset, last + window - GRAM)])
        found.append(np.stack([grams[at].view(np.int64), content.view(np.int64), (at + begin) << 16 | (at - first) << 8 | (last - first)]))
    return np.concatenate(found, axis=1)


class Columns:
    """A matrix of symbols in a temporary file, written in blocks of rows and read one column at a time."""

    def __init__(self, width: int):
        self.file, self.width, self.blocks = tempfile.TemporaryFile(), width, []

    def append(self, symbols: np.ndarray) -> None:
        self.blocks.append((self.file.tell(), len(symbols)))
        self.file.write(np.ascontiguousarray(symbols.T).tobytes())

    def column(self, number: int) -> np.ndarray:
        parts = []
        for start, rows in self.blocks:
            self.file.seek(start + 2 * number * rows)
            parts.append(np.frombuffer(self.file.read(2 * rows), np.int16))
        return np.concatenate(parts)


def _least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of ``values[low + 1 .. high]`` for each pair, from minima over spans of powers of two."""
    spans, out, length = values, np.empty(len(low), values.dtype), high - low
    power = 1
    while len(length) and power <= length.max():
        now = (length >= power) & (length < 2 * power)
        out[now] = np.minimum(spans[low[now] + 1], spans[high[now] - power + 1])
        spans = np.minimum(spans[:-power], spans[power:]) if len(spans) > power else spans
        power *= 2
    return out


def earlier_windows(columns: Columns, age: np.ndarray, window: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each start column, the rows whose window there equals that of a row with a smaller ``age``.

    Columns are taken from the last to the first, and each round inserts one symbol of every
    row: a stable sort by it turns the order of the suffixes so far into the new order, and
    the common prefixes of neighbours grow by one or fall to none. Windows that agree in
    ``window`` symbols then lie side by side.
    """
    order, common = np.arange(len(age)), np.zeros(len(age), np.uint8)
    for number in range(columns.width - 1, -1, -1):
        symbols = columns.column(number)[order]
        place = np.argsort(symbols, kind="stable")
        same = symbols[place[1:]] == symbols[place[:-1]]
        grown = np.zeros(len(age), np.uint8)
        low, high = place[:-1][same], place[1:][same]
        grown[1:][same] = np.minimum(_least_between(common, low, high), window - 1) + 1
        order, common = order[place], grown
        if number <= columns.width - window:
            start = np.flatnonzero(common < window)
            oldest = np.repeat(np.minimum.reduceat(age[order], start), np.diff(np.append(start, len(order))))
            yield number, order[age[order] > oldest]


def _aligned(segments: pa.RecordBatch, window: int) -> np.ndarray:
    """Segments as rows of symbols with their anchors in one column; -1 where a segment has no byte."""
    lead = window - GRAM
    out = np.full((segments.num_rows, lead + window), -1, np.int16)
    for row, before, text in zip(out, segments.column("before").to_pylist(), segments.column("bytes").to_pylist(), strict=True):
        row[lead - before : lead - before + len(text)] = np.frombuffer(text, np.uint8)
    return out


def _repeats(segments: list[pa.RecordBatch], window: int) -> pa.RecordBatch:
    """Spans covered by windows that an earlier row of ``segments`` has too."""
    rows, lead = pa.Table.from_batches(segments), window - GRAM
    columns = Columns(lead + window)
    for batch in segments:
        columns.append(_aligned(batch, window))
    first = lead - rows.column("before").to_numpy()
    last = first + pa.compute.binary_length(rows.column("bytes")).to_numpy() - window
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for number, found in earlier_windows(columns, np.arange(rows.num_rows), window):
        found = found[(first[found] <= number) & (number <= last[found])]
        hits.append((found, np.full(len(found), number)))
    row, number = (np.concatenate(x) for x in zip(*hits))
    start = rows.column("at").to_numpy()[row] - lead + number
    taken = rows.select(["doc", "twin"]).take(pa.array(row)).combine_chunks()
    merged = taken.append_column("start", pa.array(start)).append_column("end", pa.array(start + window))
    return merged.to_batches()[0] if len(row) else pa.RecordBatch.from_pylist([], schema=merged.schema)


def _repeats_in_crowds(cut: DataFrame, window: int) -> DataFrame:
    """Spans of windows that start earlier too, for anchors with too many places for one task: every window is a row of its own."""
    windows = cut.select("hash", "doc", "twin", (F.col("at") - F.col("before")).alias("first"), "bytes",
                         F.explode(F.expr(f"sequence(0, length(bytes) - {window})")).alias("step"))
    windows = windows.select("hash", F.xxhash64(F.substring("bytes", F.col("step") + 1, F.lit(window))).alias("content"),
                             F.struct("doc", "twin", (F.col("first") + F.col("step")).alias("start")).alias("place"))
    firsts = staged(windows.groupBy("hash", "content").agg(F.min("place").alias("origin"), F.count("*").alias("n")).where("n > 1"), "windows")
    later = windows.join(firsts, ["hash", "content"]).where("place != origin")
    return later.select("place.*", (F.col("place.start") + window).alias("end"))


def repeated_spans(docs: DataFrame, window: int, crowd: int = CROWD) -> DataFrame:
    """Spans (doc, twin, start, end) of ``docs`` (doc, twin, bytes) covered by strings of ``window`` bytes that also start earlier.

    Only windows with equal anchors can be equal, so anchors that occur once leave first. Of places with
    the same bytes all around the anchor, all but the first are repeats as a whole. The first ones
    of each anchor, whose surroundings differ, are cut out of the texts and compared column by column.
    Those of an anchor with more than ``crowd`` places, such as a phrase that most texts hold, are too many for
    one task: there, windows are grouped one by one. Groups are found before the rows are joined with
    them, so that Spark can split the joins of frequent ones.
    """
    id_type = docs.schema["doc"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["hash", "content", "place", "doc", "twin"]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [anchors(text.as_py(), window) for text in part.column("bytes")]
                owner = pa.array(np.repeat(np.arange(len(found)), [f.shape[1] for f in found]))
                columns = [pa.array(c) for c in np.concatenate(found, axis=1)] if found else []
                yield pa.RecordBatch.from_arrays([*columns, part.column("doc").take(owner), part.column("twin").take(owner)], names=names)

    every = docs.mapInArrow(find, f"hash long, content long, place long, doc {id_type}, twin int")
    shared = staged(every.groupBy("hash").count().where("count > 1").select("hash", (F.col("count") > crowd).alias("crowded")), "shared-anchors")
    found = staged(every.join(shared, "hash"), "anchors")
    origins = staged(found.groupBy("hash", "content", "crowded").agg(F.min(F.struct("doc", "twin", "place")).alias("origin")), "origins")
    at, before, more = F.expr("place >> 16"), F.expr("place >> 8 & 255"), F.expr("place & 255")
    copies = found.join(origins.drop("crowded"), ["hash", "content"]).where(F.struct("doc", "twin", "place") != F.col("origin"))
    copies = copies.select("doc", "twin", (at - before).alias("start"), (at - before + more + window).alias("end"))
    various = origins.groupBy("hash").count().where("count > 1").select("hash")
    wanted = origins.join(various, "hash").select("hash", "crowded", "origin.*").groupBy("doc", "twin").agg(
        F.collect_list(F.struct("hash", "crowded", "place")).alias("places"))
    cut = _with_document(docs, wanted).select("doc", "twin", "bytes", F.explode("places").alias("p")).select("doc", "twin", "bytes", "p.*")
    cut = cut.select("hash", "crowded", "doc", "twin", at.alias("at"), before.alias("before"), F.substring(
        "bytes", (at - before + 1).cast("int"), (more + window).cast("int")).alias("bytes"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:  # sorted by anchor, then from the earliest place on
            if not batch.num_rows:
                continue
            keys = batch.column("hash").to_numpy()
            cut_at = int(np.searchsorted(keys, keys[-1]))
            if sum(b.num_rows for b in held) >= 50_000 and (cut_at or held[-1].column("hash")[-1].as_py() != keys[0]):
                yield _repeats([*held, batch.slice(0, cut_at)], window)
                held, batch = [], batch.slice(cut_at)
            held.append(batch)
        if held:
            yield _repeats(held, window)

    once = cut.where("not crowded").drop("crowded").repartition("hash").dropDuplicates(["hash", "doc", "twin", "at"])  # repeated rows are one document
    grouped = once.sortWithinPartitions("hash", "doc", "twin", "at")
    spans = copies.union(grouped.mapInArrow(compare, f"doc {id_type}, twin int, start long, end long"))
    return spans if shared.where("crowded").isEmpty() else spans.union(_repeats_in_crowds(cut.where("crowded"), window))


def _with_document(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the columns found for them; always the same kind of join, so that Spark deals out the texts once."""
    side = found.withColumnsRenamed({"doc": "found_doc", "twin": "found_twin"})
    return docs.join(side, docs["doc"].eqNullSafe(side["found_doc"]) & (docs["twin"] == side["found_twin"]), "left").drop("found_doc", "found_twin")


KEPT = pa.struct([("bytes", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        kept, end, runs = [], 0, 0
        for span in sorted(found or (), key=lambda s: s["start"]):
            if span["start"] > end or not runs:
                kept.append(text[end : span["start"]])
                runs += 1
            end = max(end, span["end"])
        left = b"".join([*kept, text[end:]])
        out.append({"bytes": left, "n_bytes": len(text), "n_removed": len(text) - len(left), "n_spans": runs})
    return pa.array(out, KEPT)


def without_repeated_strings(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 100,
                             crowd: int = CROWD) -> DataFrame:
    """Each document's bytes without those covered by a string of ``window`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same one. Strings are judged
    on the input, not on what is left. Returns doc (the id), twin (tells texts of one id apart), the struct
    ``left`` of bytes, n_bytes, n_removed and n_spans, and, if there are any, the struct ``others`` of the other columns. Null
    texts count as empty; null ids come first; rows repeated with one id and text are one document, lose
    the same and have the other columns of one of them.
    """
    if not 2 * GRAM <= window <= 255:
        raise ValueError(f"windows have from {2 * GRAM} to 255 bytes")
    doc, twin = F.col(id_col).alias("doc"), F.hash(text_of(text_col)).alias("twin")
    texts = docs.select(doc, twin, text_of(text_col).cast("binary").alias("bytes"))
    spans = repeated_spans(texts, window, crowd).groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = _with_document(texts, spans)
    if others := [c for c in docs.columns if c not in (id_col, text_col)]:
        joined = _with_document(joined, docs.select(doc, twin, F.struct(*others).alias("others")).dropDuplicates(["doc", "twin"]))
    removing = F.arrow_udf(_without_spans, "bytes binary, n_bytes long, n_removed long, n_spans long")
    return joined.select(*(c for c in joined.columns if c not in ("bytes", "spans")), removing("bytes", "spans").alias("left"))


def repeated_strings_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document how many of its bytes repeat earlier strings of 100 bytes, and the digest of the rest."""
    return without_repeated_strings(documents(spark, sf_dir).select("doc_id", "text")).select(
        F.col("doc").alias("doc_id"), "left.n_bytes", "left.n_removed", "left.n_spans", F.sha2("left.bytes", 256).alias("kept_sha256"))


def _whole_characters(texts: pa.Array) -> pa.Array:
    """Texts without the broken characters that a cut through their bytes leaves."""
    return pa.array([text.decode(errors="ignore") for text in texts.to_pylist()], pa.string())


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with what is left of their texts; one that loses all of it goes. Null texts become empty ones."""
    df = without_repeated_strings(docs).where("left.n_removed < left.n_bytes or left.n_bytes = 0")
    others = ["others.*"] if "others" in df.columns else []
    df = df.select(F.col("doc").alias("doc_id"), *others, F.arrow_udf(_whole_characters, "string")("left.bytes").alias("text"))
    return df.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)
