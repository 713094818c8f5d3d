"""Player strength from won and lost matches, whoever played with and against whom."""

from __future__ import annotations

from math import log, sqrt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from arenaflow.operators.players import of_known_players
from arenaflow.sinks.workspace import run_folder

RATINGS = "account_id BIGINT, games BIGINT, rating DOUBLE"
MIDDLE, SCALE = 1500.0, 400.0


def team_games(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match and account, how many ``games`` it has and its ``side``: those for Radiant minus those for Dire."""
    side = F.when(F.col("team") == "Radiant", 1).when(F.col("team") == "Dire", -1)
    played = of_known_players(events).where(side.isNotNull()).join(matches.select("match_id"), "match_id", "left_semi")
    return played.groupBy("match_id", "account_id").agg(F.count(F.lit(1)).alias("games"), F.sum(side).alias("side"))


class StrengthFit:
    """Finds the weights under which the matches' outcomes are likeliest, less half the sum of their squares.

    Newton steps, each solved by conjugate gradients. A step of either sends the players' values to their matches and the matches'
    values back, as joins and sums, and writes one row per player. Only sums over all players reach the driver.
    """

    def __init__(self, games: DataFrame, matches: DataFrame):
        self.spark = games.sparkSession
        self.folder, self.tables = run_folder(self.spark, "player_strength"), 0
        self.games = self._stored(games.where("side <> 0").select("match_id", "account_id", "side"))[0]
        self.matches = self._stored(matches.select("match_id", F.col("radiant_win").cast("double").alias("won")))[0]

    def _stored(self, df: DataFrame, **sums: Column) -> tuple[DataFrame, dict[str, float]]:
        self.tables += 1
        path, seen = f"{self.folder}/{self.tables}", Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(name) for name, c in sums.items()]).write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), {name: value or 0.0 for name, value in seen.get.items()}

    def _margins(self, players: DataFrame, value: Column, offset: float) -> DataFrame:
        """Each match with the sum of its players' values, Dire's counted negative, plus ``offset``."""
        sent = self.games.join(players.select("account_id", value.alias("value")), "account_id")
        sums = sent.groupBy("match_id").agg(F.sum(F.col("side") * F.col("value")).alias("margin"))
        return self.matches.join(sums, "match_id", "left").withColumn("margin", F.coalesce("margin", F.lit(0.0)) + F.lit(offset))

    def _sent_back(self, matches: DataFrame, players: DataFrame, **sums: Column) -> DataFrame:
        found = self.games.join(matches, "match_id").groupBy("account_id").agg(*[F.sum(c).alias(name) for name, c in sums.items()])
        return players.join(found, "account_id")

    def run(self, tolerance: float = 1e-8, rounds: int = 50) -> DataFrame:
        """``(account_id, weight)`` of every player with a side in some match."""
        players = self._stored(self.games.select("account_id").distinct().withColumn("weight", F.lit(0.0)))[0]
        outcomes = self.matches
        offset = log((won := outcomes.agg(F.avg("won")).first()[0]) / (1 - won))
        side, weight = F.col("side"), F.col("weight")
        for _ in range(rounds):
            chance = 1 / (1 + F.exp(-F.col("margin")))
            now = self._margins(players, weight, offset).select("match_id", "won", (chance - F.col("won")).alias("error"), (chance * (1 - chance)).alias("doubt"))
            self.matches, total = self._stored(now, error=F.col("error"), doubt=F.col("doubt"))
            slopes = self._sent_back(self.matches, players, error=side * F.col("error"), own=side * side * F.col("doubt"), shared=side * F.col("doubt"))
            slopes = slopes.select("account_id", "weight", (-F.col("error") - weight).alias("rest"), (F.col("own") + 1).alias("own"), "shared")
            players, left = self._stored(slopes, steep=F.col("rest") * F.col("rest"))
            steep = sqrt(left["steep"] + total["error"] ** 2)
            if steep < tolerance:
                break
            players, change = self._newton_step(players, -total["error"], total["doubt"], max(tolerance / 3, min(0.1, steep) * steep / 10))
            offset += change
        return players.select("account_id", "weight")

    def _newton_step(self, players: DataFrame, rest: float, own: float, enough: float) -> tuple[DataFrame, float]:
        """Players with their new weights, and the change of the offset, which is one more unknown beside theirs.

        Each pass applies the second derivatives to the scaled remainder; directions and their images follow by recurrence.
        """
        zero = F.lit(0.0)
        state = players.withColumns({"step": zero, "way": zero, "image": zero})
        move = way = image = last = length = 0.0
        while True:
            scaled = F.col("rest") / F.col("own")
            ahead = rest / own
            seen = self._margins(state, scaled, ahead).withColumn("margin", F.col("margin") * F.col("doubt"))
            found = self._sent_back(seen.select("match_id", "margin"), state, applied=F.col("side") * F.col("margin"))
            found = found.withColumn("applied", F.col("applied") + scaled)
            state, sums = self._stored(found, size=F.col("rest") * scaled, bend=scaled * F.col("applied"), shared=scaled * F.col("shared"), left=F.col("rest") * F.col("rest"))
            applied = sums["shared"] + own * ahead
            size, bend = sums["size"] + rest * ahead, sums["bend"] + ahead * applied
            if sqrt(sums["left"] + rest * rest) <= enough or size == 0:
                return state.select("account_id", (F.col("weight") + F.col("step")).alias("weight")), move
            turn = size / last if last else 0.0
            length = size / (bend - turn * size / length) if length else size / bend
            last = size
            way, image = ahead + turn * way, applied + turn * image
            move, rest = move + length * way, rest - length * image
            state = state.withColumns({"way": scaled + F.lit(turn) * F.col("way"), "image": F.col("applied") + F.lit(turn) * F.col("image")})
            state = state.withColumns({"step": F.col("step") + F.lit(length) * F.col("way"), "rest": F.col("rest") - F.lit(length) * F.col("image")}).drop("applied")


def player_strength(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Every player's games and rating: 1500 for one who changes nothing, 400 more for ten times the odds to win.

    ``events`` has one row per match and slot, ``matches`` one per match with ``radiant_win``. Without wins of both
    sides there is nothing to compare, and no row.
    """
    known = matches.where("match_id is not null and radiant_win is not null")
    outcomes = known.agg(F.count_if("radiant_win").alias("won"), F.count_if(~F.col("radiant_win")).alias("lost")).first()
    if not outcomes["won"] or not outcomes["lost"]:
        return events.sparkSession.createDataFrame([], RATINGS)
    games = team_games(events, known)
    weights = StrengthFit(games, known).run()
    played = games.groupBy("account_id").agg(F.sum("games").alias("games")).join(weights, "account_id", "left")
    return played.select("account_id", "games", (F.lit(MIDDLE) + F.lit(SCALE / log(10)) * F.coalesce("weight", F.lit(0.0))).alias("rating"))
