"""Match documents -> one player event per picked hero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.functions import columns as C
from arenaflow.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from arenaflow.schemas import EVENT_COLUMNS, PLAYER_STATS


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def player_events(
    matches: DataFrame,
    heroes: DataFrame,
    stamp: Column | str = "fetched_at",
    keep: tuple[str, ...] = (),
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Flatten match documents into the 27-column player event.

    ``matches`` carries the raw match columns (``match_id``, ``duration``,
    ``game_mode``, ``radiant_win``, ``radiant_score``, ``dire_score``,
    ``players``). One event per players element whose ``hero_id`` is neither
    NULL nor 0; a NULL or empty ``players`` gives none. Missing numbers become
    0, while ``match_id``, ``radiant_win`` and ``account_id`` stay NULL. A NULL
    or empty name becomes ``Anonymous``. ``timestamp`` is ``stamp`` (a
    TIMESTAMP) as ISO-8601 UTC text. Columns in ``keep`` are carried through,
    plus ``player_pos``, the element's position in ``players``.

    ``heroes`` is the ``(hero_id, hero_name)`` dimension; it is broadcast after
    a size check, and ids it lacks are named ``Unknown Hero (<id>)``.
    """
    stamp_col = F.col(stamp) if isinstance(stamp, str) else stamp
    flat = matches.select(
        *[F.col(k) for k in keep],
        stamp_col.alias("_stamp"),
        "match_id", "duration", "game_mode", "radiant_score", "dire_score", "radiant_win",
        F.posexplode("players").alias("player_pos", "p"),
    ).where(F.coalesce(F.col("p.hero_id"), F.lit(0)) != 0)

    name = F.col("p.personaname")
    slot = _zero(F.col("p.player_slot"))
    shaped = flat.select(
        *[F.col(k) for k in keep],
        "player_pos",
        C.iso_utc(F.col("_stamp")).alias("timestamp"),
        F.lit("MATCH_END").alias("event_type"),
        F.col("match_id"),
        _zero(F.col("duration")).alias("duration"),
        _zero(F.col("game_mode")).alias("game_mode"),
        _zero(F.col("radiant_score")).alias("radiant_score"),
        _zero(F.col("dire_score")).alias("dire_score"),
        F.col("radiant_win"),
        F.col("p.account_id").alias("account_id"),
        F.when(name.isNull() | (name == ""), F.lit("Anonymous")).otherwise(name).alias("player_name"),
        slot.alias("player_slot"),
        C.team(slot).alias("team"),
        F.col("p.hero_id").alias("hero_id"),
        *[_zero(F.col(f"p.{raw}")).alias(out) for raw, out in PLAYER_STATS],
    ).withColumn("result", C.result("team", "radiant_win")).withColumn(
        "kda", C.kda("kills", "deaths", "assists")
    )

    dim = heroes.select(F.col("hero_id").cast("int").alias("hero_id"), F.col("hero_name").alias("_dim_name"))
    dim = broadcast_if_small(dim, broadcast_rows)
    named = shaped.join(dim, "hero_id", "left").withColumn(
        "hero_name",
        F.coalesce(F.col("_dim_name"), F.format_string("Unknown Hero (%d)", F.col("hero_id"))),
    )
    return named.select(*[F.col(k) for k in keep], "player_pos", *EVENT_COLUMNS)


def events_only(events: DataFrame) -> DataFrame:
    """Just the 27 event columns, in order."""
    return events.select(*EVENT_COLUMNS)
