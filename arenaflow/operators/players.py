"""Players compared with each other: a fair ranking, activity by period, and grades on each hero."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from arenaflow.functions.columns import half_up_ratio, parse_iso_instant, utc_date
from arenaflow.operators.stats import kda_cents

#: The account that all private profiles share.
PRIVATE_ACCOUNT = 4_294_967_295
GRADED = ("kda", "gpm", "xpm", "hero_damage", "tower_damage", "last_hits")


def of_known_players(events: DataFrame) -> DataFrame:
    """Events of accounts that belong to one player."""
    return events.where(F.col("account_id") != PRIVATE_ACCOUNT)


def fair_ranking(events: DataFrame) -> DataFrame:
    """All accounts ranked by mean KDA, as if each had also played an average account's games with average success.

    So a few lucky games don't win. The average is learned from all ``events``, one per game; those without KDA are left
    out. Accounts are put in order by the distinct values of ``fair_kda``, of which there are at most as many as
    the KDA range has steps of 0.0001, and equal ones share a rank.
    """
    games = of_known_players(events).where(kda_cents().isNotNull())
    players = games.groupBy("account_id").agg(F.count(F.lit(1)).alias("games"), F.sum(kda_cents()).alias("cents"))
    every = players.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("games"), F.lit(0)).alias("games"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents")).first()

    def scaled(c: str):
        return F.col(c).cast("decimal(38,0)") * F.lit(every["n"])

    fair = half_up_ratio(scaled("cents") + F.lit(every["cents"]), (scaled("games") + F.lit(every["games"])) * F.lit(100), 4)
    rated = players.select("account_id", "games", half_up_ratio(F.col("cents"), F.col("games") * 100).alias("avg_kda"), fair.alias("fair_kda"))
    better = Window.orderBy(F.desc("fair_kda")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = rated.groupBy("fair_kda").agg(F.count(F.lit(1)).alias("n")).select(
        "fair_kda", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).alias("rank"))
    return rated.join(ranks, "fair_kda").select("rank", "account_id", "games", "avg_kda", "fair_kda")


def daily_player_sketches(events: DataFrame, log_size: int = 14) -> DataFrame:
    """One sketch of the accounts seen on each UTC date, from which the number of players of any period can be estimated.

    A sketch takes up to ``2 ** log_size`` bytes, whatever the number of players; its standard error is 0.8 percent
    at 14. Sketches merge, so later periods don't need the events.
    """
    dated = of_known_players(events).select(utc_date(parse_iso_instant("timestamp")).alias("event_date"), "account_id")
    return dated.where("event_date is not null").groupBy("event_date").agg(F.hll_sketch_agg("account_id", F.lit(log_size)).alias("players"))


def active_players(sketches: DataFrame, period_days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """How many different players were active in the periods of so many days that end on each date with events."""
    periods = sketches.select("event_date", "players", F.explode(F.array(*map(F.lit, period_days))).alias("period_days"))
    later = periods.select("players", "period_days", F.explode(F.sequence("event_date", F.date_add("event_date", F.col("period_days") - 1))).alias("event_date"))
    merged = later.groupBy("event_date", "period_days").agg(F.hll_sketch_estimate(F.hll_union_agg("players")).cast("double").alias("players"))
    return merged.join(sketches.select("event_date"), "event_date", "left_semi").select("event_date", "period_days", "players")


def game_grades(events: DataFrame) -> DataFrame:
    """For each game the percentage of all games on the same hero that it equals or beats, by six measures.

    The percentages are worked out for the distinct values of each hero, which the range of a measure bounds,
    and looked up for each game. A game without a value has no grade. Events without a hero are left out.
    """
    games = events.where("hero_id <> 0").select("match_id", "player_slot", "account_id", "hero_id", *GRADED)
    for measure in GRADED:
        values = games.where(F.col(measure).isNotNull()).groupBy("hero_id", measure).agg(F.count(F.lit(1)).alias("n"))
        hero = Window.partitionBy("hero_id")
        upto = F.sum("n").over(hero.orderBy(measure).rowsBetween(Window.unboundedPreceding, 0))
        grades = values.select("hero_id", measure, (F.lit(100.0) * upto / F.sum("n").over(hero)).alias(f"{measure}_pct"))
        games = games.join(grades, ["hero_id", measure], "left")
    return games.select("match_id", "player_slot", "account_id", "hero_id", *[f"{m}_pct" for m in GRADED])
