"""Hero, player and match statistics over player events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.functions.columns import half_up_ratio, parse_iso_instant, python_round
from arenaflow.operators.latest import latest_by
from arenaflow.schemas import (
    HERO_STATS_COLUMNS,
    MATCH_TRENDS_COLUMNS,
    PLAYER_PERFORMANCE_COLUMNS,
    RUN_HERO_STATS_COLUMNS,
)


def kda_cents(c: str = "kda") -> Column:
    """KDA as whole hundredths; KDA values are published with two decimals."""
    return F.round(F.col(c) * F.lit(100)).try_cast("bigint")


def _kda_mean2() -> Column:
    return half_up_ratio(F.sum(kda_cents()), F.count(kda_cents()) * F.lit(100), 2)


def _wins() -> Column:
    return F.count_if(F.col("result") == F.lit("WIN"))


HERO_MEASURES = ["kills", "deaths", "assists", "gpm", "xpm", "hero_damage", "tower_damage", "last_hits", "duration"]


def hero_sums(events: DataFrame, keys: tuple[str, ...] = ("hero_id", "hero_name"), extra: tuple[Column, ...] = ()) -> DataFrame:
    """Per ``keys``: ``extra`` aggregates, picks, wins and the exact sum and count of each measure.

    Sums and counts merge by addition, so the same columns serve a batch
    aggregate, a streaming aggregate kept in state, or a merge of partial
    results; ``finalize_hero_stats`` turns them into the published averages.
    """
    aggs = [F.count(F.lit(1)).alias("total_picks"), _wins().alias("total_wins")]
    for m in HERO_MEASURES:
        aggs += [F.sum(m).cast("bigint").alias(f"sum_{m}"), F.count(m).alias(f"n_{m}")]
    aggs += [F.sum(kda_cents()).cast("bigint").alias("sum_kda_cents"), F.count(kda_cents()).alias("n_kda")]
    return events.groupBy(*keys).agg(*aggs, *extra)


def finalize_hero_stats(sums: DataFrame, stamp: str | Column) -> DataFrame:
    """Published hero statistics from ``hero_sums`` columns.

    Averages skip NULLs and are rounded half up from the exact mean; an
    average with no value is NULL. ``win_rate = 100 * wins / picks``.
    """
    avg = {m: half_up_ratio(F.col(f"sum_{m}"), F.col(f"n_{m}")) for m in HERO_MEASURES}
    avg["kda"] = half_up_ratio(F.col("sum_kda_cents"), F.col("n_kda") * F.lit(100))
    out = sums.select(
        "hero_id", "hero_name", F.col("total_picks").cast("bigint"), F.col("total_wins").cast("bigint"),
        *[avg[m].alias(f"avg_{m}") for m in ["kills", "deaths", "assists", "kda", "gpm", "xpm",
                                             "hero_damage", "tower_damage", "last_hits", "duration"]],
        half_up_ratio(F.col("total_wins") * F.lit(100), F.col("total_picks")).alias("win_rate"),
        (F.lit(stamp) if isinstance(stamp, str) else stamp).alias("timestamp"),
    )
    return out.select(*HERO_STATS_COLUMNS)


def hero_order() -> list[Column]:
    """Most picked first, then hero id and name (NULL last)."""
    return [F.desc("total_picks"), F.asc_nulls_last("hero_id"), F.asc_nulls_last("hero_name")]


def hero_stats(events: DataFrame, stamp: str) -> DataFrame:
    """Per ``(hero_id, hero_name)``: picks, wins, win rate and rounded averages.

    NULL is a group value, so all-NULL events form a group. ``stamp`` is the
    run's ISO stamp. Ordered by picks descending, then id and name.
    """
    return finalize_hero_stats(hero_sums(events), stamp).orderBy(*hero_order())


def hero_stats_by_patch(events: DataFrame, patch: str, order: list[str]) -> DataFrame:
    """Per ``(hero_id, patch_side)``: hero statistics before and after the instant ``patch``.

    The side is NULL where the event's stamp is missing or does not parse. Names never split a row;
    ``hero_name`` is that of the row's last event by ``order``.
    """
    at = parse_iso_instant("timestamp")
    side = F.when(at < parse_iso_instant(F.lit(patch)), "before").when(at.isNotNull(), "after")
    latest = F.max_by("hero_name", F.struct(*order)).alias("hero_name")
    sums = hero_sums(events.withColumn("patch_side", side), ("hero_id", "patch_side"), (latest,))
    # The side rides in the place of the run stamp, which these rows do not have.
    published = finalize_hero_stats(sums, F.col("patch_side")).withColumnRenamed("timestamp", "patch_side")
    averages = [c for c in HERO_STATS_COLUMNS if c.startswith("avg_")]
    return published.select("hero_id", "patch_side", "hero_name", "total_picks", "total_wins", *averages, "win_rate")


def player_hero_breakdown(events: DataFrame) -> DataFrame:
    """Per ``(account_id, hero_id)``, NULL a value in both: games, wins and the exact mean KDA."""
    return events.groupBy("account_id", "hero_id").agg(
        F.count(F.lit(1)).alias("games"), _wins().alias("wins"), _kda_mean2().alias("avg_kda")
    )


PLAYER_MEASURES = ["kills", "deaths", "assists", "gpm", "xpm"]


def player_sums(events: DataFrame) -> DataFrame:
    """Per ``(account_id, player_name)``: games, wins and the exact sum and count of each measure; they merge by addition."""
    measures = {m: F.col(m) for m in PLAYER_MEASURES} | {"kda_cents": kda_cents()}
    return events.groupBy("account_id", "player_name").agg(
        F.count(F.lit(1)).alias("games_played"), _wins().alias("wins"),
        *[F.coalesce(F.sum(c).cast("bigint"), F.lit(0)).alias(f"sum_{m}") for m, c in measures.items()],
        *[F.count(c).alias(f"n_{m}") for m, c in measures.items()],
    )


def finalize_player_performance(sums: DataFrame) -> DataFrame:
    """Published player statistics from ``player_sums`` columns; a total or average without any value is NULL."""
    def mean(m: str) -> Column:
        return half_up_ratio(F.col(f"sum_{m}"), F.col(f"n_{m}") * F.lit(100 if m == "kda_cents" else 1))

    totals = [F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}")).alias(f"total_{m}") for m in PLAYER_MEASURES[:3]]
    averages = [mean(m).alias(f"avg_{m}") for m in PLAYER_MEASURES]
    return sums.select(
        "account_id", "player_name", "games_played", "wins", *averages, mean("kda_cents").alias("avg_kda"), *totals,
        half_up_ratio(F.col("wins") * F.lit(100), F.col("games_played")).alias("win_rate"),
    ).select(*PLAYER_PERFORMANCE_COLUMNS)


def player_performance(events: DataFrame, ordered: bool = True) -> DataFrame:
    """Per ``(account_id, player_name)``: games, wins, averages, totals and win rate.

    NULL accounts named Anonymous form one group and a renamed account splits
    in two. The hot private account is absorbed by partial aggregation.
    Ordered by the rounded ``avg_kda`` descending, then account (NULL last)
    and name; ``ordered=False`` skips the global sort when the rows are only
    stored.
    """
    out = finalize_player_performance(player_sums(events))
    if not ordered:
        return out
    return out.orderBy(
        F.desc_nulls_last("avg_kda"), F.asc_nulls_last("account_id"), F.asc_nulls_last("player_name")
    )


def distinct_matches(events: DataFrame, order: tuple[str, ...] = ("msg_timestamp", "partition", "offset")) -> DataFrame:
    """One row per ``match_id`` (NULL is one row) from the latest event of the match.

    Values are copied as decoded, NULLs included.
    """
    return latest_by(
        events, ["match_id"], list(order), ["duration", "radiant_win", "radiant_score", "dire_score"]
    )


def match_sums(matches: DataFrame, *keys: str) -> DataFrame:
    """Counts, sums and extremes of distinct matches, per ``keys``; rows of separate matches can be combined."""
    averaged = ("duration", "radiant_score", "dire_score")
    return matches.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.count_if(F.col("radiant_win") == F.lit(True)).alias("radiant_wins"),
        F.count_if(F.col("radiant_win") == F.lit(False)).alias("dire_wins"),
        *[F.sum(c).cast("bigint").alias(f"sum_{c}") for c in averaged],
        *[F.count(c).alias(f"n_{c}") for c in averaged],
        F.max("duration").alias("longest_match"),
        F.min("duration").alias("shortest_match"),
    )


def match_trends_from_sums(sums: DataFrame) -> DataFrame:
    """One summary row over all rows of ``match_sums``."""
    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).alias(c)

    def mean(c: str, scale: int = 2) -> Column:
        return half_up_ratio(F.sum(f"sum_{c}"), F.sum(f"n_{c}"), scale)

    return sums.agg(
        total("total_matches"), total("radiant_wins"), total("dire_wins"),
        mean("duration", 0).alias("avg_duration_seconds"),
        mean("radiant_score").alias("avg_radiant_score"),
        mean("dire_score").alias("avg_dire_score"),
        F.max("longest_match").alias("longest_match"),
        F.min("shortest_match").alias("shortest_match"),
    ).select(*MATCH_TRENDS_COLUMNS)


def match_trends(matches: DataFrame) -> DataFrame:
    """One summary row over distinct matches; each match counts once."""
    return match_trends_from_sums(match_sums(matches))


def avg_event_duration(events: DataFrame) -> DataFrame:
    """Unrounded mean duration over event rows with a match id (a match weighs per event)."""
    return events.where(F.col("match_id").isNotNull()).agg(F.avg("duration").cast("double").alias("avg_duration"))


def batch_summary(events: DataFrame) -> DataFrame:
    """Total events and the number of hero and player groups (NULL counted as a value)."""
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct(F.struct("hero_id", "hero_name")).alias("unique_heroes"),
        F.count_distinct(F.struct("account_id", "player_name")).alias("unique_players"),
    )


def hero_stats_run(events: DataFrame, stamp: str) -> DataFrame:
    """The collector's per-run hero statistics, rounded the way Python rounds.

    ``avg_X = sum(X) / picks`` and ``win_rate = 100 * wins / picks``, each a
    double rounded to 2 decimals from its exact binary value, ties to even.
    Events carry defaults, so no measure is NULL.
    """
    picks = F.count(F.lit(1))

    def mean(c: str) -> Column:
        return python_round(F.sum(c).cast("double") / picks.cast("double"))

    agg = events.groupBy("hero_id", "hero_name").agg(
        picks.alias("total_picks"),
        _wins().alias("total_wins"),
        mean("kills").alias("avg_kills"),
        mean("deaths").alias("avg_deaths"),
        mean("assists").alias("avg_assists"),
        # The sum of the KDA doubles, taken as the double nearest the exact
        # sum (so it does not depend on summation order), then divided.
        python_round((F.sum(kda_cents()).cast("double") / F.lit(100.0)) / picks.cast("double")).alias("avg_kda"),
        mean("gpm").alias("avg_gpm"),
        mean("xpm").alias("avg_xpm"),
        mean("hero_damage").alias("avg_hero_damage"),
        mean("duration").alias("avg_duration"),
    )
    out = agg.withColumn(
        "win_rate", python_round((F.col("total_wins") * F.lit(100)).cast("double") / F.col("total_picks").cast("double"))
    ).withColumn("timestamp", F.lit(stamp))
    return out.select(*RUN_HERO_STATS_COLUMNS).orderBy(*hero_order())


def top_by_picks(stats: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most picked rows with ``rank``; a top-k, not a full sort."""
    return ranked(stats, hero_order(), n)


def ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k merged once
    (TakeOrderedAndProject); the rank window then runs over at most ``n`` rows.
    """
    from pyspark.sql.window import Window

    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
