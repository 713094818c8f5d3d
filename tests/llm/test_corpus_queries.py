"""Every column of the corpus queries against plain Python, over one small made-up corpus."""

import math
import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from arenaflow.llm import (exact_dedup, filter_audit, language, language_model, packing, pieces, quality_rules, simhash, suffix_dedup,
                           token_counts, toxicity)
from tests.llm.corpora import folder_of, prose

SHARED = prose(50, 20)
TEXTS = {
    1: None, 2: "", 3: " \n\t", 4: "½ ² 7", 5: prose(5, 300), 6: prose(5, 300).upper(), 7: prose(5, 300), 8: f"{prose(8, 60)}\n{SHARED}\n{prose(9, 60)}",
    9: f"{SHARED}\n{prose(10, 10)}\n{SHARED}", 10: "a b c " * 40, 11: "# x * y\nline one\nline one\n\n\nline one\n" + prose(11, 70), 12: "É́ ß Σ 𝟘\x00 İ̇ naïve",
    13: prose(13, 5000), 14: "one", 15: "ONE", 16: "two words",
}
TEXTS |= {i: prose(i, 60) + (" schlecht und böse" if i % 2 else " good and kind") for i in range(20, 60)}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def remainder(doc_id, folds):
    return crc32(str(doc_id).encode()) % folds


def digest(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = [(i, t, "de" if i % 2 else "en", "web", len(t or "")) for i, t in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    return folder_of(spark, str(tmp_path_factory.mktemp("corpus")), docs, [(i, i % 2, i % 2) for i in range(20, 60)])


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found) and found.keys() == TEXTS.keys()
    return found


def test_packed_pieces_hold_every_token_once(spark, corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in TEXTS.items()}
    ends, fill = Counter(), Counter()
    rows = packing.packed_pieces(spark, corpus).collect()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == crc32(digest(ids[r.doc_id][r.start : r.start + r.length]))
        ends[r.doc_id] += r.length
    assert ends == {i: len(x) for i, x in ids.items()}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 4096


def test_languages_are_learned_ones_or_undetermined(spark, corpus):
    for i, r in by_id(language.language_predictions(spark, corpus)).items():
        assert r.held_out == (remainder(i, 3) == 1) and 0 <= r.score <= 1
        assert r.lang_pred in (("en", "de") if any(c.isalpha() for c in TEXTS[i] or "") else ("und",)), i


def test_removed_bytes_are_those_of_earlier_strings(spark, corpus):
    seen, found = set(), by_id(suffix_dedup.repeated_strings_removed(spark, corpus))
    for i, text in sorted(TEXTS.items()):
        text = (text or "").encode()
        gone = bytearray(len(text))
        for at in range(len(text) - 99):
            if text[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(text[at : at + 100])
        left = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        expected = (len(text), len(text) - len(left), len(re.findall(b"\1+", gone)), sha256(left).hexdigest())
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, found[i].kept_sha256) == expected, i


def test_toxicity_columns(spark, corpus):
    for i, r in by_id(toxicity.toxicity_scores(spark, corpus)).items():
        assert r.held_out == (remainder(i, 4) == 2) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)


def test_near_duplicate_columns(spark, corpus):
    found = by_id(simhash.near_duplicate_groups(spark, corpus))
    assert {found[i].fingerprint for i in (1, 2, 3)} == {"0" * 16} and {found[i].component_id for i in (1, 2, 3)} == {1}
    assert {found[i].component_id for i in (5, 6, 7)} == {5} and {found[i].component_id for i in (14, 15)} == {14}
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in found.values())


def test_exact_duplicate_columns(spark, corpus):
    groups = {}
    for i, text in TEXTS.items():
        groups.setdefault(lowered(text), []).append(i)
    for i, r in by_id(exact_dedup.exact_duplicates(spark, corpus)).items():
        text = lowered(TEXTS[i])
        keep = max(groups[text])
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (keep, len(groups[text]), i == keep, sha256(text.encode()).hexdigest())


def test_quality_statistics(spark, corpus):
    for i, r in by_id(quality_rules.quality_verdicts(spark, corpus)).items():
        words, lines, text = words_of(TEXTS[i]), (TEXTS[i] or "").split("\n"), TEXTS[i] or ""
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        double = sum(bool(words_of(line)) and line in lines[:k] for k, line in enumerate(lines))
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), double, len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, i
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.kept and r.base_failed)


def test_sentence_pieces_equal_the_library(spark, corpus):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for i, r in by_id(pieces.piece_round_trip(spark, corpus)).items():
        ids = library.encode(TEXTS[i] or "", add_bos=True, add_eos=True)
        expected = (len(ids), sha256(digest(ids)).hexdigest(), sha256(library.decode(ids).encode()).hexdigest())
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == expected, i


def test_token_counts_equal_the_library(spark, corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, r in by_id(token_counts.token_counts(spark, corpus)).items():
        n = len(tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((TEXTS[i] or "").encode()), n, n > 1024), i


def test_base_scores_of_texts(spark, corpus):
    tokens = {i: [*words_of(lowered(t)), None] for i, t in TEXTS.items()}
    counts = Counter(w for i, ws in tokens.items() if remainder(i, 7) != 2 for w in ws)
    total = sum(counts.values())
    for i, r in by_id(language_model.corpus_scores(spark, corpus)).items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (remainder(i, 7) == 2, len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0, i


def test_audit_removes_each_failing_document_once_in_every_order(spark, corpus):
    rows = filter_audit.filter_interactions(spark, corpus)
    assert rows.count() == 2 * 120 * 5
    sums = rows.groupBy("part", "filter_order").agg(F.sum("removed").alias("removed"), F.min("kept").alias("kept"), F.sum("shapley").alias("shares"))
    parts = Counter("de" if i % 2 else "en" for i in TEXTS)
    for r in sums.collect():
        assert r.removed + r.kept == parts[r.part] and r.shares == 120 * r.removed


def test_pipeline_keeps_one_copy_and_packs_what_is_left(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    kept, fill = {r.doc_id for r in rows}, Counter()
    assert kept <= TEXTS.keys() and not kept & {1, 2, 3, 4, 10, 12, 14, 15, 16}
    assert len(kept & {5, 6, 7}) == 1 and {8, 13} <= kept
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 4096
