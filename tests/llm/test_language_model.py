from collections import Counter
from math import isclose, log10
from zlib import crc32

import numpy as np

from arenaflow.llm import language_model
from arenaflow.llm.language_model import BackoffAutomaton, corpus_scores, text_scores
from tests.llm.corpora import COLUMNS, folder_of, no_documents, odd_documents, prose

PRIOR = 30.0


def plain_scores(docs):
    """(tokens, known tokens, tokens learned from, base score, score) of each (text, learned from) by dictionaries."""
    texts = [[w.lower() for w in (text or "").encode().split()] + [b" "] for text, _ in docs]
    learned = [text for text, (_, learn) in zip(texts, docs, strict=True) if learn]
    words, pairs = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip([b" ", *t], t))
    total = sum(words.values())

    def alone(word):
        return (words[word] + 1) / (total + len(words) + 1)

    return [(len(t), sum(words[w] > 0 for w in t), total, sum(log10(alone(w)) for w in t),
             sum(log10((pairs[p] + PRIOR * alone(p[1])) / (words[p[0]] + PRIOR)) for p in zip([b" ", *t], t))) for t in texts]


def same(found, expected):
    return all(a == b if isinstance(b, int) else isclose(a, b, rel_tol=1e-9) for a, b in zip(found, expected, strict=True))


def test_every_document_has_its_probability(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 1000)
    texts = [prose(i % 40, 30 + i) for i in range(200)] + [None, "", "  ", "ÉA\x0bb\x1cc  ß", "Word word WORD\n"]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], COLUMNS).repartition(3)
    result = corpus_scores(spark, folder_of(spark, str(tmp_path), docs))
    assert result.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    held = [crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    expected = plain_scores([(t, not h) for t, h in zip(texts, held, strict=True)])
    rows = sorted(result.collect())
    assert len(rows) == len(texts)
    for row, e in zip(rows, expected, strict=True):
        assert row["held_out"] == held[row["doc_id"]]
        assert same(tuple(row)[2:], e), row


def test_odd_documents(spark):
    docs = odd_documents(spark).selectExpr("*", "doc_id = 2 as learned", "9 as score")
    rows = [(r["text"], bool(r["learned"])) for r in docs.collect()]
    found = [tuple(r)[1:] for r in text_scores(docs, "learned").collect()]
    assert len(found) == len(rows)
    assert all(same(a, b) for a, b in zip(sorted(found), sorted(plain_scores(rows)), strict=True))
    assert text_scores(no_documents(spark).selectExpr("*", "true as learned"), "learned").count() == 0


def test_chances_after_any_word_add_up_to_one():
    pairs, counts, words = np.array([1, 3, 4, 5, 6]), np.array([2, 1, 1, 0, 1]), np.array([2, 2, 1])
    chances = np.array([0.4, 0.4, 0.2])
    automaton = BackoffAutomaton.build(pairs, counts, words, chances, 3.0)
    for state in range(3):
        after = [automaton.arcs.get(state * 3 + w) for w in range(3)]
        seen = sum(10 ** a for a in after if a is not None)
        rest = sum(10 ** (automaton.failures[state] + automaton.words[w]) for w, a in enumerate(after) if a is None)
        assert isclose(seen + rest, 1)
