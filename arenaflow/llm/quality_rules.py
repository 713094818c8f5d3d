"""Quality filtering by a learned decision list over text statistics, in DataFrame operations throughout."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.tables import documents, free_name, labels, staged, text_of

SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"

#: What the rules look at: shares of the text, so that a rule means the same for short and long texts.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines": "cast(n_dup_lines as double)",
    "words": "cast(n_words as double)",
}


def _pinned(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with ``value`` computed once a row; a plain column would be evaluated anew wherever a lambda uses it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_text_statistics(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """``docs`` with a struct ``name`` of counts over the whole text.

    Words are runs of characters other than ASCII white space. ``n_repeat_words`` counts
    the words in three-word windows that the text has at least twice: in texts where a window's
    hash repeats, windows are sorted by hash, neighbours compared word by word, and the places found merged in order.
    """
    words, hashes, order, text = f"{name}_words", f"{name}_hashes", f"{name}_order", text_of(text_col)
    df = _pinned(docs, words, F.filter(F.split(text, f"{SPACE}+"), lambda w: w != ""))
    w = F.col(words)
    last = F.greatest(F.size(w) - 3, F.lit(-1))
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    df = _pinned(df, hashes, F.transform(places, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))
    h = F.col(hashes)
    placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    df = _pinned(df, order, F.when(F.size(F.array_distinct(h)) < F.size(h), placed).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>")))
    s = F.col(order)

    def same(a: Column, b: Column) -> Column:
        equal = a["hash"] == b["hash"]
        for k in range(3):
            equal = equal & (F.get(w, a["at"] + k) == F.get(w, b["at"] + k))
        return F.coalesce(equal, F.lit(False))

    repeated = F.sort_array(F.transform(F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1))), lambda x: x["at"]))
    covered = F.aggregate(
        repeated, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda at, x: F.struct((at["n"] + x + 3 - F.greatest(x, at["end"])).alias("n"), (x + 3).alias("end")), lambda at: at["n"])
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))

    def left_of(pattern: str) -> Column:
        return F.char_length(F.regexp_replace(text, pattern, "")).cast("long")

    stats = F.struct(
        F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        left_of(SYMBOLS).alias("n_symbols"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"), left_of("[^A-Z]+").alias("n_capitals"))
    return _pinned(df, name, stats).drop(words, hashes, order)


@dataclass(frozen=True)
class Condition:
    """``feature`` is above ``threshold``, or at most as large."""

    feature: str
    above: bool
    threshold: float

    def column(self, value: Column) -> Column:
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule) -> Column:
    return reduce(Column.__and__, (c.column(F.col(c.feature)) for c in rule), F.lit(True))


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Condition | None, int]:
    """The condition with the largest information gain over ``rows``, and how many good rows it leaves in.

    One aggregation counts both classes between neighbouring thresholds for all features.
    """

    def step(feature: str) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, thresholds[feature])), lambda x: F.col(feature) > x))

    steps = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), step(f).alias("step")) for f in thresholds])).alias("at")
    counted = rows.select(steps, "bad").groupBy("at").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()
    by_step = {(r["at"]["feature"], r["at"]["step"]): (r["bad"], r["good"]) for r in counted}
    best, gain, left = None, 0.0, 0
    for feature, values in thresholds.items():
        cells = [by_step.get((feature, i), (0, 0)) for i in range(len(values) + 1)]
        bad, good = (sum(c[i] for c in cells) for i in (0, 1))
        if not values or not bad:
            continue
        below_bad = below_good = 0
        for threshold, (b, g) in zip(values, cells[:-1], strict=True):
            below_bad, below_good = below_bad + b, below_good + g
            for above, p, n in ((True, bad - below_bad, good - below_good), (False, below_bad, below_good)):
                value = p * (log2(p / (p + n)) - log2(bad / (bad + good))) if p else 0
                if value > gain + 1e-9:
                    best, gain, left = Condition(feature, above, threshold), value, n
    return best, left


def learn_rules(rows: DataFrame, *, min_precision: float = 0.9, min_cover: int = 5, max_rules: int = 12,
                max_conditions: int = 4, steps: int = 24) -> list[Rule]:
    """An ordered list of conjunctions that find the rows with ``bad`` = 1 among those with 0.

    Sequential covering: each rule grows on two thirds of the rows left by those before it, one
    condition at a time, and is then pruned to the prefix that does best on the other third. A rule
    counts only if it covers at least ``min_cover`` bad rows there and ``min_precision`` of what it
    covers is bad. Each step is one aggregation. Rows without both classes give no rules.
    """
    shares = [i / steps for i in range(1, steps)]
    cuts = rows.groupBy("bad").agg(*[F.percentile_approx(f, shares, 1000).alias(f) for f in FEATURES]).collect()
    if len(cuts) < 2:
        return []
    seen = {f: sorted({v for r in cuts for v in r[f]}) for f in FEATURES}
    thresholds = {f: [(a + b) / 2 for a, b in pairwise(v)] for f, v in seen.items() if len(v) > 1}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows.where(reduce(Column.__and__, (~_covers(r) for r in rules), F.lit(True)))
        growing, pruning = left.where("not held_back"), left.where("held_back")
        rule: Rule = ()
        while len(rule) < max_conditions:
            condition, good = _best_condition(growing.where(_covers(rule)), thresholds)
            if condition is None:
                break
            rule += (condition,)
            if not good:
                break
        if not rule:
            break
        sums = [F.sum(F.when(_covers(rule[:k]), c).otherwise(0)) for k in range(1, len(rule) + 1) for c in (F.col("bad"), 1 - F.col("bad"))]
        found = [v or 0 for v in pruning.agg(*sums).first()]
        scored = [((p - n) / (p + n) if p + n else -1, -k, p, n) for k, (p, n) in enumerate(zip(found[::2], found[1::2], strict=True), 1)]
        _, k, bad, good = max(scored)
        if bad < min_cover or bad < min_precision * (bad + good):
            break
        rules.append(rule[:-k])
    return rules


def verdict(rules: list[Rule], stats: str) -> Column:
    """The decision list as one ordered conditional expression: false for texts that a rule rejects."""
    out = None
    for rule in rules:
        hit = reduce(Column.__and__, (c.column(F.expr(_qualified(FEATURES[c.feature], stats))) for c in rule))
        out = F.when(hit, F.lit(False)) if out is None else out.when(hit, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def _qualified(expression: str, stats: str) -> str:
    for field in ("n_symbols", "n_capitals", "word_chars", "n_repeat_words", "n_words", "n_dup_lines"):
        expression = expression.replace(field, f"`{stats}`.{field}")
    return expression


def base_failed(stats: str) -> Column:
    """Too short, or more than half of its words in repeated windows."""
    s = F.col(stats)
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def learn_quality(docs: DataFrame, marks: DataFrame, *, sample: int = 8_000) -> list[Rule]:
    """Rules for texts marked with quality 0, from at most ``sample`` labelled documents.

    ``sample`` bounds the rows to learn from, taken in the order of a hash of their id.
    Texts that fail the base check teach nothing, since they never reach the rules.
    """
    marked = marks.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = with_text_statistics(rows, "text", "stats").where(~base_failed("stats"))
    values = [F.expr(_qualified(e, "stats")).alias(f) for f, e in FEATURES.items()]
    bad = (F.col("quality") == 0).cast("int").alias("bad")
    return learn_rules(staged(rows.select(*values, bad, (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 0).alias("held_back")), "quality-sample"))


def judged(docs: DataFrame, rules: list[Rule], *, text_col: str = "text", stats: str = "text_stats") -> DataFrame:
    """``docs`` with their statistics, ``base_failed`` and the decision list's ``kept``.

    Null and empty texts have no words and fail the base check. Columns that already have one of these names are replaced.
    """
    df = with_text_statistics(docs, text_col, stats)
    return df.withColumns({"base_failed": base_failed(stats), "kept": ~base_failed(stats) & verdict(rules, stats)})


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    docs = documents(spark, sf_dir)
    rules = learn_quality(docs, labels(spark, sf_dir))
    counts = [F.col(f"text_stats.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged(docs.select("doc_id", "text"), rules).select("doc_id", *counts, "base_failed", "kept")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the base check and the rules, with all their columns. Null texts have no words and fail."""
    rules = learn_quality(docs, labels(spark, sf_dir))
    probe = free_name(docs, "quality_probe")
    df = with_text_statistics(docs, "text", probe)
    return df.where(~base_failed(probe) & verdict(rules, probe)).select(*docs.columns)
