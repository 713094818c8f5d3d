import random
from itertools import permutations

from arenaflow.llm.filter_audit import audited_filters, filter_interactions, shapley_weights
from tests.llm.corpora import folder_of, no_documents, odd_documents, prose

MARKS = "doc_id long, quality int, toxic int"


def plain_audit(docs, marks):
    """Every order applied to every document, one step after another."""
    marked = {}
    for i, quality, toxic in marks:
        known = marked.get(i, (0, 0))
        marked[i] = (max(quality or 0, known[0]), max(toxic or 0, known[1]))
    least = {}
    for i, text, _ in docs:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    rows = []
    for i, text, part in docs:
        text = text or ""
        words = text.encode().split()
        failed = {"A": len(words) < 200, "B": len(set(words)) * 2 < len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
                  "D": any(c in "#$%&*|" for c in text), "E": i is not None and i > least[text]}
        rows.append((part or "", failed, marked.get(i, (0, 0)) if i is not None else (0, 0)))
    out, removed_by = {}, {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[1][name]]
                failing = [r for r in rows if r[0] == part and r[1][name]]
                left = [r for r in left if not r[1][name]]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(sum(r[1].values()) == 1 for r in failing),
                                                   sum(r[2][0] == 1 for r in gone), sum(r[2][1] == 1 for r in gone)]
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def as_dict(df):
    return {(r[0], r[1], r[2]): tuple(r)[3:] for r in df.collect()}


def test_audit_equals_applying_every_order(spark, tmp_path):
    good = " ".join(f"word{i}" for i in range(250))
    docs = [(1, good, "en"), (2, good, "en"), (3, good, "de"), (4, "SHOUT " * 300, "en"), (5, "same " * 300 + "$", None), (6, prose(1, 20), ""),
            (7, None, "en"), (8, "", "de"), (9, good + " |", "de"), (10, good.upper(), "en"), (11, "É" * 400, "en")]
    marks = [(1, 1, 0), (2, 1, 0), (2, 0, 1), (4, 0, 1), (5, None, 1), (9, 1, None), (99, 1, 1)]
    frame = spark.createDataFrame([(i, t, p, "s", 0) for i, t, p in docs], "doc_id long, text string, lang string, source string, n_chars long")
    result = filter_interactions(spark, folder_of(spark, str(tmp_path), frame, marks))
    assert result.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = as_dict(result)
    assert found == plain_audit(docs, marks)
    assert len(found) == 3 * 120 * 5


def test_audit_of_odd_documents(spark):
    docs = odd_documents(spark)
    marks = spark.createDataFrame([(1, 1, 1), (None, 1, 1)], MARKS)
    rows = [(r["doc_id"], r["text"], r["lang"]) for r in docs.collect()]
    assert as_dict(audited_filters(docs, marks)) == plain_audit(rows, [(1, 1, 1)])
    assert audited_filters(no_documents(spark), marks).count() == 0


def test_shapley_values_are_sums_over_all_orders():
    rng = random.Random(3)
    for n in (2, 3, 5):
        removed = [0, *[rng.randint(1, 99) for _ in range(2**n - 1)]]
        sums = [0] * n
        for order in permutations(range(n)):
            before = 0
            for i in order:
                sums[i] += removed[before | 1 << i] - removed[before]
                before |= 1 << i
        assert sums == [sum(w * r for w, r in zip(row, removed, strict=True)) for row in shapley_weights(n)]
