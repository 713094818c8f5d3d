"""Dashboard panels over the serving event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from arenaflow.functions.columns import parse_iso_instant

TOP_HEROES = 20


def hero_pick_counts(serving: DataFrame) -> DataFrame:
    """Documents per hero name (NULL names ignored): ``(hero_name, pick_count)``."""
    return (
        serving.where(F.col("hero_name").isNotNull())
        .groupBy("hero_name")
        .agg(F.count(F.lit(1)).alias("pick_count"))
    )


def top_from_counts(counts: DataFrame, n: int = TOP_HEROES) -> DataFrame:
    """The ``n`` names with the highest ``pick_count``, ties by name, ranked from 1.

    The cut is a top-k, so only ``n`` rows per task reach the final merge.
    """
    order = [F.desc("pick_count"), F.asc("hero_name")]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "hero_name",
        F.col("pick_count").cast("bigint").alias("pick_count"),
    )


def hero_pick_top(serving: DataFrame, n: int = TOP_HEROES) -> DataFrame:
    """The ``n`` hero names with the most documents (NULL names ignored), ranked."""
    return top_from_counts(hero_pick_counts(serving), n)


def hero_pick_share(top: DataFrame) -> DataFrame:
    """Each top hero's share of the picks within the top (at most 20 rows)."""
    total = F.sum("pick_count").over(Window.partitionBy())
    return top.select("rank", "hero_name", "pick_count",
                      F.try_divide(F.col("pick_count").cast("double"), total.cast("double")).alias("share"))


def team_result_counts(serving: DataFrame) -> DataFrame:
    """Documents per (team, result), NULL teams ignored, NULL results kept."""
    return (
        serving.where(F.col("team").isNotNull())
        .groupBy("team", "result")
        .agg(F.count(F.lit(1)).alias("result_count"))
    )


def breakdown_from_counts(pairs: DataFrame, teams: int = 2, results: int = 3) -> DataFrame:
    """The nested panel from ``(team, result, result_count)`` rows.

    ``team_count`` includes rows of results that are not kept (NULL results
    too). The panel sees one pre-aggregated row per pair, a handful in total.
    """
    team_total = F.sum("result_count").over(Window.partitionBy("team"))
    with_team = pairs.withColumn("team_count", team_total)
    team_rank = F.dense_rank().over(Window.orderBy(F.desc("team_count"), F.asc("team")))
    kept = with_team.withColumn("team_rank", team_rank).where(F.col("team_rank") <= teams)
    inner = kept.where(F.col("result").isNotNull())
    result_rank = F.row_number().over(
        Window.partitionBy("team").orderBy(F.desc("result_count"), F.asc("result"))
    )
    out = inner.withColumn("result_rank", result_rank).where(F.col("result_rank") <= results)
    return out.select(
        "team", "result", F.col("team_count").cast("bigint"), F.col("result_count").cast("bigint"),
        F.col("team_rank").cast("int"), F.col("result_rank").cast("int"),
    )


def team_result_breakdown(serving: DataFrame, teams: int = 2, results: int = 3) -> DataFrame:
    """Counts per team, then per result within each kept team (NULL teams and results ignored)."""
    return breakdown_from_counts(team_result_counts(serving), teams, results)


def apply_count_delta(
    previous: DataFrame | None, before: DataFrame | None, after: DataFrame, counter, keys: list[str], measure: str
) -> DataFrame:
    """Counts after replacing the rows ``before`` with the rows ``after``.

    ``counter`` turns rows into ``keys + [measure]`` counts. New counts are
    the previous ones plus the counts of ``after`` minus those of ``before``,
    so a batch costs work in proportion to the rows it touched, not to the
    table. Keys whose count drops to 0 disappear.
    """
    parts = [counter(after)]
    if previous is not None:
        parts.append(previous.select(*keys, measure))
    if before is not None:
        parts.append(counter(before).withColumn(measure, -F.col(measure)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    summed = union.groupBy(*keys).agg(F.sum(measure).cast("bigint").alias(measure))
    return summed.where(F.col(measure) != 0)


def in_time_range(serving: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose ISO timestamp text lies in ``[start, end]``; unparseable text is out."""
    ts = parse_iso_instant("timestamp")
    lo = parse_iso_instant(F.lit(start))
    hi = parse_iso_instant(F.lit(end))
    return serving.where(ts.isNotNull() & (ts >= lo) & (ts <= hi))
