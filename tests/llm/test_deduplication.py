import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from arenaflow.llm import sieve
from arenaflow.llm.exact_dedup import exact_copies
from arenaflow.llm.line_dedup import drop_repeated_lines, without_repeated_lines
from arenaflow.llm.quality_rules import keep_good
from arenaflow.llm.simhash import GrayIndex, fingerprint, keep_one_of_each, local_roots, near_duplicates
from arenaflow.llm.suffix_dedup import drop_repeated_strings, without_repeated_strings
from tests.llm.corpora import COLUMNS, folder_of, no_documents, odd_documents, prose


def test_exact_copies_match_a_plain_grouping(spark):
    docs = odd_documents(spark).union(odd_documents(spark).selectExpr("doc_id + 100", "upper(text)", *odd_documents(spark).columns[2:]))
    groups = defaultdict(list)
    for r in docs.collect():
        groups["".join(c.lower() if c.isascii() else c for c in r.text or "")].append(r.doc_id)
    expected = sorted((i or -1, max((x for x in g if x is not None), default=None) or -1, len(g)) for g in groups.values() for i in g)
    found = exact_copies(docs).collect()
    assert sorted((r.doc_id or -1, r.keep_id or -1, r.group_size) for r in found) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    assert exact_copies(no_documents(spark)).count() == 0


def test_repeat_filter_grows_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(sieve, "FILTER_HASHES", 1500)
    hashes = spark.range(100_000).select(F.xxhash64("id").alias("h"))
    rows = hashes.union(hashes.limit(4000)).union(spark.range(5000).select(F.lit(7).cast("long")))
    repeats = sieve.RepeatFilter(rows)
    found = repeats.flagged(rows, "h", "maybe").groupBy("h").agg(F.count("*").alias("n"), F.min("maybe").alias("maybe")).groupBy(F.col("n") > 1, "maybe").count()
    counts = {(r[0], r.maybe): r["count"] for r in found.collect()}
    assert repeats.slices == 3 and counts[True, True] == 4001 and (True, False) not in counts
    assert counts[False, True] < 0.05 * 100_000


def test_pipeline_stages_keep_columns_named_like_their_own(spark, tmp_path):
    docs = spark.createDataFrame([(i, prose(i, 80), "x", "y", "z") for i in range(4)] + [(9, None, "x", "y", "z")],
                                 "doc_id long, text string, quality_probe string, near_key string, line_result string")
    folder = folder_of(spark, str(tmp_path), docs)
    for stage in (keep_good, drop_repeated_lines, keep_one_of_each, drop_repeated_strings):
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns and {tuple(r)[2:] for r in left.collect()} == {("x", "y", "z")}, stage
    assert drop_repeated_strings(spark, docs.select("doc_id", "text"), folder).count() == 5


def repeated_bytes(texts, window):
    """Bytes removed from each text (in order of id) by looking up every window in all before it."""
    seen, out = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - window + 1):
            part = text[at : at + window]
            if part in seen:
                gone[at : at + window] = b"\1" * window
            seen.add(part)
        out.append(bytes(b for b, g in zip(text, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize(("window", "crowd"), [(64, 100_000), (100, 100_000), (255, 100_000), (64, 1), (100, 20)])
def test_repeated_strings_match_brute_force(spark, window, crowd):
    rng, texts = random.Random(window), []
    for _ in range(80):
        text = "".join(rng.choice(["ab ", "a", "aaaa", "é", "ab ab "]) for _ in range(rng.randint(0, 200)))
        if texts and rng.random() < 0.7:
            other, at = rng.choice(texts), rng.randint(0, 300)
            text = text[:50] + other[at : at + rng.randint(50, 400)] + text[50:]
        texts.append(text)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc: bytes(r.left.bytes) for r in without_repeated_strings(docs, window=window, crowd=crowd).collect()}
    assert [found[i] for i in range(len(texts))] == repeated_bytes([t.encode() for t in texts], window)


def test_odd_documents_lose_repeated_strings_and_keep_their_columns(spark):
    docs = odd_documents(spark)
    assert without_repeated_strings(docs).count() == docs.count()
    left = drop_repeated_strings(spark, docs, "")
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {1, 3, 4, 5, 6, 7, 8, None}
    assert without_repeated_strings(no_documents(spark)).count() == 0


def test_repeated_rows_are_no_copies_of_each_other(spark):
    texts = [" ".join(prose(100 * i + k, 20) + " " + prose(k, 12)[:90] for k in range(5)) for i in range(1, 4)]
    docs = spark.createDataFrame([(0, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[2])], "doc_id long, text string")
    for crowd in (1, 100_000):
        assert [r.left.n_removed for r in without_repeated_strings(docs, crowd=crowd).collect()] == [0] * 4


@pytest.mark.parametrize("run", [1, 2, 3, 5])
def test_repeated_lines_match_brute_force(spark, run):
    rng = random.Random(run)
    texts = ["\n".join(rng.choice(["a", "b", "c d", " ", "e"]) for _ in range(rng.randint(0, 12))) for _ in range(60)]
    seen, expected = set(), []
    for text in texts:
        lines = [line for line in text.split("\n") if line.strip()]
        gone = set()
        for at in range(len(lines) - run + 1):
            if (part := tuple(lines[at : at + run])) in seen:
                gone.update(range(at, at + run))
            seen.add(part)
        expected.append([line for at, line in enumerate(lines) if at not in gone])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.lines for r in without_repeated_lines(docs, min_lines=run).collect()}
    assert [[x for x in rows[i].text.split("\n") if x.strip()] for i in range(len(texts))] == expected
    odd = odd_documents(spark)
    assert without_repeated_lines(odd).select(odd.columns).count() == odd.count() and without_repeated_lines(no_documents(spark)).count() == 0


def test_long_passages_of_few_lines_go_and_short_lines_stay(spark):
    long, half, rest = prose(11, 51), prose(12, 30), prose(13, 21)
    texts = [f"{long}\nshared\n{half}\n{rest}\n{prose(14, 50)}", f"one\n{long}\ntwo", f"one\n {half}\n", f"three\n{half}\n{rest}\nfour",
             f"{half}\nfive\n{rest}", prose(14, 50), long, f"six\n{long}\nshared"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for run in (3, 4):
        left = {r.doc_id: r.lines.text for r in without_repeated_lines(docs, min_lines=run).collect()}
        assert [left[i] for i in range(len(texts))] == [texts[0], "one\ntwo", texts[2], "three\nfour", texts[4], texts[5], "", "six"]
    rng = random.Random(8)
    texts = ["\n".join(" ".join(["w"] * rng.randint(1, 4)) for _ in range(rng.randint(0, 9))) for _ in range(50)]
    seen, expected = set(), []
    for text in texts:
        lines, gone = text.split("\n") if text else [], set()
        for at in range(len(lines)):
            for end in range(at + 1, len(lines) + 1):
                part = tuple(lines[at:end])
                if len(part) >= 5 or len(" ".join(part).split()) >= 7:
                    gone.update(range(at, end) if part in seen else ())
                    seen.add(part)
        expected.append("\n".join(line for at, line in enumerate(lines) if at not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.lines.text for r in without_repeated_lines(docs, min_lines=5, min_words=7).collect()}
    assert [left[i] for i in range(len(texts))] == expected


def test_index_connects_all_close_fingerprints():
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 1 << 63, 20, dtype=np.uint64)]
    for _ in range(700):
        value = prints[rng.integers(len(prints))]
        for bit in rng.choice(64, rng.integers(0, 6), replace=False):
            value ^= 1 << int(bit)
        prints.append(value)
    prints, groups = np.array(prints, np.uint64), rng.integers(0, 2, len(prints))
    close = (np.bitwise_count(prints[:, None] ^ prints) <= 3) & (groups[:, None] == groups)
    a, b = GrayIndex(groups, prints).links(3)
    assert close[a, b].all() and (local_roots(len(prints), a, b) == local_roots(len(prints), *np.nonzero(close))).all()


def plain_fingerprint(text):
    """Bit by bit, from the shingles of three words with their repeats."""
    words = [w for w in re.split("[\\x20\\x09-\\x0D]+", "".join(c.lower() if c.isascii() else c for c in text)) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_fingerprints_equal_plain_ones():
    for text in [prose(1, 50), "ÉA b\tC\x0bd " * 9, "", " \n", "One", "one TWO", "a b c", "x\x1cy z É w", prose(2, 700)]:
        assert int(fingerprint(text.encode(), 3)) == plain_fingerprint(text), text


def test_near_duplicates_match_brute_force(spark):
    base = [prose(seed, 200).split() for seed in range(6)]
    rng, texts = random.Random(4), []
    for i in range(60):
        words = list(base[i % 6])
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += ["", None, " \n", "one", "One", "two words"]
    prints = np.array([fingerprint((t or "").encode(), 3) for t in texts], np.uint64)
    root = local_roots(len(texts), *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3))
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(texts))] == list(zip(prints.tolist(), root.tolist(), strict=True))


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 1, 3, 6, 7, 7, 8]
    assert keep_one_of_each(spark, spark.createDataFrame([], COLUMNS), "").count() == 0
