"""What the picked heroes of a match say: pairs, benchmarks and the chance to win."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from arenaflow.functions.columns import half_up_ratio

BENCHMARK_METRICS = ("kda", "gpm", "xpm", "hero_damage", "tower_damage", "last_hits")
BENCHMARK_PERCENTS = (25, 50, 75, 90, 99)


def lineups(events: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per match id, the outcome in its latest event and the heroes picked.

    ``picks`` holds ``(hero_id, team, result)`` from the latest copy of each player slot, without
    slots that picked no hero, so it is as long as a match has slots, however often the match was
    published. Events without a match id are left out.
    """
    copy = F.struct(*order, "radiant_win", "hero_id", "team", "result")
    slots = events.where(F.col("match_id").isNotNull()).groupBy("match_id", "player_slot").agg(F.max(copy).alias("last"))
    pick = F.when(F.col("last.hero_id") != 0, F.struct("last.hero_id", "last.team", "last.result"))
    return slots.groupBy("match_id").agg(
        F.max("last")["radiant_win"].alias("radiant_win"), F.collect_list(pick).alias("picks")
    )


def hero_pair_stats(matches: DataFrame) -> DataFrame:
    """Per ordered pair of heroes that met in a match, ``with`` or ``against`` each other: games, wins, win rate.

    ``matches`` comes from ``lineups``; wins are those of the first hero. Picks without a team have no pairs.
    Pairs are counted inside each task first, so what is shuffled grows with the hero list, not with the matches.
    """
    sided = matches.select(F.filter("picks", lambda p: p["team"].isNotNull()).alias("picks"))
    first = sided.select("picks", F.posexplode("picks").alias("i", "one"))
    pairs = first.select("i", "one", F.posexplode("picks").alias("j", "other")).where("i <> j")
    relation = F.when(F.col("one.team") == F.col("other.team"), "with").otherwise("against")
    counts = pairs.groupBy(
        relation.alias("relation"), F.col("one.hero_id").alias("hero_id"), F.col("other.hero_id").alias("other_hero_id")
    ).agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("one.result") == "WIN").alias("wins"))
    return counts.withColumn("win_rate", half_up_ratio(F.col("wins") * 100, F.col("games")))


def hero_benchmarks(events: DataFrame) -> DataFrame:
    """Per hero and metric: the number of known values and their exact percentiles, each a value that occurs.

    Equal values are counted before they are put in order, so the ordered rows of a hero are bounded
    by the range of the metric, not by the hero's games. Events without a hero are left out.
    """
    metrics = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in BENCHMARK_METRICS
    ])).alias("m")
    values = events.where(F.col("hero_id") != 0).select("hero_id", metrics).select("hero_id", "m.*")
    counted = values.where(F.col("value").isNotNull()).groupBy("hero_id", "metric", "value").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("hero_id", "metric")
    upto = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("upto", F.sum("n").over(upto)).withColumn("games", F.sum("n").over(group))
    return ranked.groupBy("hero_id", "metric").agg(
        F.max("games").alias("games"),
        *[F.min(F.when(F.col("upto") * 100 >= F.col("games") * p, F.col("value"))).alias(f"p{p}") for p in BENCHMARK_PERCENTS],
    )


def _side(pick: Column) -> Column:
    return F.when(pick["team"] == "Radiant", 1.0).when(pick["team"] == "Dire", -1.0).otherwise(0.0)


def fit_draft_weights(matches: DataFrame) -> DataFrame | None:
    """Learn how each hero bears on Radiant's chance to win, from every match whose outcome is known.

    A logistic regression on the number of Radiant's picks of a hero minus Dire's. It minimises the sum of the
    log losses plus half the sum of the squared weights; the intercept is free. Returns ``(hero_id, weight)``,
    the intercept under a NULL hero id, or None unless both outcomes occur. The hero ids are collected: there
    are as many as the game has heroes.
    """
    known = matches.where(F.col("radiant_win").isNotNull())
    seen = known.agg(F.count(F.lit(1)).alias("n"), F.count_if("radiant_win").alias("won")).first()
    if not 0 < seen["won"] < seen["n"]:
        return None
    picked = known.select(F.explode("picks.hero_id").alias("hero_id")).distinct()
    heroes = sorted(r["hero_id"] for r in picked.collect()) or [0]

    def balance(hero: Column) -> Column:
        return F.aggregate("picks", F.lit(0.0), lambda total, p: total + F.when(p["hero_id"] == hero, _side(p)).otherwise(0.0))

    features = F.transform(F.array(*[F.lit(h) for h in heroes]), balance)
    rows = known.select(F.col("radiant_win").cast("double").alias("label"), array_to_vector(features).alias("features"))
    # The library averages the losses, so the penalty is divided by the number of matches too.
    model = LogisticRegression(regParam=1.0 / seen["n"], standardization=False, tol=1e-15, maxIter=1000).fit(rows)
    weights = [(None, float(model.intercept)), *zip(heroes, map(float, model.coefficients))]
    return matches.sparkSession.createDataFrame(weights, "hero_id INT, weight DOUBLE")


def score_drafts(matches: DataFrame, weights: DataFrame) -> DataFrame:
    """Radiant's chance to win each match, by the weights that ``fit_draft_weights`` learned.

    Heroes without a weight count as 0. The weights, one per hero, become part of the expression.
    """
    by_hero = {r["hero_id"]: r["weight"] for r in weights.collect()}
    intercept = by_hero.pop(None)
    table = F.map_from_arrays(F.array(*map(F.lit, by_hero)), F.array(*map(F.lit, by_hero.values())))

    def add(total: Column, pick: Column) -> Column:
        return total + _side(pick) * F.coalesce(F.try_element_at(table, pick["hero_id"]), F.lit(0.0))

    odds = F.aggregate("picks", F.lit(intercept), add)
    return matches.select("match_id", "radiant_win", (1 / (1 + F.exp(-odds))).alias("win_probability"))
