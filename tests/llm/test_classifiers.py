import random
from collections import Counter

from pyspark.sql import functions as F

from arenaflow.llm.language import learn_languages, with_language
from arenaflow.llm.quality_rules import judged, keep_good, learn_quality, with_text_statistics
from arenaflow.llm.toxicity import learn_toxicity, toxicity
from tests.llm.corpora import no_documents, odd_documents, prose

#: Made-up syllables for each language code.
SYLLABLES = {"en": ["th", "ing", "the", "ough", "wh"], "de": ["sch", "ung", "keit", "ß", "ei"], "fr": ["eau", "tion", "é", "oux", "que"],
             "es": ["ción", "ñ", "ado", "lla", "ue"], "xx": ["zq", "qz", "zz", "qq", "zqz"]}


def text_in(rng, language, words=60):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(5)
    rows = [(i, text_in(rng, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id < 120"))
    found = with_language(docs, model).where("doc_id >= 120").collect()
    assert sum(r.language.lang == r.lang for r in found) >= 0.97 * len(found)
    assert all(0 <= r.language.score <= 1 for r in found)
    odd = with_language(odd_documents(spark), model).collect()
    assert len(odd) == 13 and all((r.language.lang == "und") == (not r.text or not r.text.strip()) for r in odd)
    nothing = learn_languages(docs.limit(0))
    assert {r.language.lang for r in with_language(docs.limit(3), nothing).collect()} == {"und"}


def test_toxic_words_are_learned_and_found_anywhere(spark):
    """The marked words stand in for insults."""
    rng, rows, marks = random.Random(6), [], []
    for i in range(600):
        words, toxic = prose(i, 60).split(), int(i % 4 == 0)
        if toxic:
            words.insert(rng.randrange(60), rng.choice(["badword", "Worseword,"]))
        rows.append((i, " ".join(words)))
        marks.append((i, 1, toxic))
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    model = learn_toxicity(docs, labels.where("doc_id < 400"))
    assert len(model.slots) < 2000
    scored = {r.doc_id: r.toxicity for r in toxicity(docs, model).where("doc_id >= 400").collect()}
    assert sum((s >= 0.3) == (i % 4 == 0) for i, s in scored.items()) >= 0.95 * len(scored)
    assert all(0 <= r.toxicity <= 1 for r in toxicity(odd_documents(spark), model).collect())
    assert {r.toxicity for r in toxicity(docs.limit(2), learn_toxicity(docs, labels.limit(0))).collect()} == {0.5}


def test_text_statistics_match_a_plain_count(spark):
    rng = random.Random(7)
    texts = ["\n".join(" ".join(rng.choice(["a", "b", "é$", "C#", "\t"]) for _ in range(rng.randint(0, 9))) for _ in range(rng.randint(0, 6))) for _ in range(80)]
    texts += [None, "", " ", "a b", "a a a", "a a a a", "\n\n"]
    texts += ["a b 2932117 x a b 3515294 y a b 2932117", "a b 3515294 x a b 2932117 y a b 3515294"]  # hashes that end in the same 40 bits
    rows = with_text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "text", "s").collect()
    for r in rows:
        text = r.text or ""
        words = [w.decode() for w in text.encode().split()]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r.s.n_words, r.s.word_chars, r.s.n_symbols, r.s.n_dup_lines, r.s.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)), repr(text)


def test_rules_reject_what_the_labels_reject(spark, scratch_dir):
    rows, marks = [], []
    for i in range(400):
        bad = i % 5 == 0
        text = prose(i, 90)
        rows.append((i, text.replace(" ", "$$ ") if bad else text))
        marks.append((i, int(not bad), 0))
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    rules = learn_quality(docs, labels.where("doc_id < 300"))
    assert rules and all(r.kept == (r.doc_id % 5 != 0) for r in judged(docs, rules).collect())
    assert learn_quality(docs, labels.limit(0)) == []
    odd = odd_documents(spark)
    assert judged(odd.drop("kept"), rules).count() == 13 and judged(no_documents(spark), []).count() == 0
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    both = docs.withColumn("extra", F.lit(1))
    kept = keep_good(spark, both, scratch_dir)
    assert kept.columns == both.columns and kept.count() == 320


def test_numbers_are_no_letters(spark):
    docs = spark.createDataFrame([(i, prose(i, 30), ("en", "de")[i % 2]) for i in range(20)], "doc_id long, text string, lang string")
    model = learn_languages(docs)
    assert model.predict("½ ² 12 ٣")[0] == "und" and model.predict("½ x")[0] != "und"
