"""Data-quality reports over events, listings and the serving table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from arenaflow.functions.columns import parse_iso_instant
from arenaflow.schemas import EVENT_COLUMNS


def redelivery_report(events: DataFrame) -> DataFrame:
    """Matches whose events reached the topic more than once.

    Per match: ``messages`` (events), ``slots`` (distinct player slots, NULL
    one value), ``max_copies`` (most events on one slot) and ``changed_slots``
    (slots whose copies differ in any field but the download stamp, NULL
    equal to NULL). A slot's copies differ exactly when the smallest and the
    greatest copy differ, so each slot needs only ``min`` and ``max``, both
    combined map-side, instead of a distinct count that shuffles every copy.
    """
    fields = [c for c in EVENT_COLUMNS if c != "timestamp"]
    copy = F.struct(*fields)
    per_slot = (
        events.where(F.col("match_id").isNotNull())
        .groupBy("match_id", "player_slot")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(copy).alias("_lo"), F.max(copy).alias("_hi"))
        .withColumn("changed", ~F.col("_lo").eqNullSafe(F.col("_hi")))
    )
    return (
        per_slot.groupBy("match_id")
        .agg(
            F.sum("copies").cast("bigint").alias("messages"),
            F.count(F.lit(1)).alias("slots"),
            F.max("copies").cast("bigint").alias("max_copies"),
            F.count_if(F.col("changed")).alias("changed_slots"),
        )
        .where(F.col("max_copies") > 1)
    )


def name_changes(events: DataFrame) -> DataFrame:
    """Accounts seen under two or more distinct display names (byte-wise)."""
    return (
        events.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.array_sort(F.collect_set("player_name")).alias("names"),
            F.count(F.lit(1)).alias("events"),
        )
        .where(F.size("names") >= 2)
    )


def hero_name_conflicts(events: DataFrame) -> DataFrame:
    """Hero ids carried under two or more names, with the earliest and latest name.

    ``first_name``/``last_name`` come from the events with the smallest and
    greatest timestamp text (ties: smaller, then greater name).
    """
    stamped = F.col("timestamp").isNotNull() & F.col("hero_name").isNotNull()
    pair = F.when(stamped, F.struct("timestamp", "hero_name"))
    return (
        events.where(F.col("hero_id").isNotNull())
        .groupBy("hero_id")
        .agg(
            F.array_sort(F.collect_set("hero_name")).alias("names"),
            F.count(F.lit(1)).alias("events"),
            F.min(pair).alias("_first"),
            F.max(pair).alias("_last"),
        )
        .where(F.size("names") >= 2)
        .select("hero_id", "names", "events", F.col("_first.hero_name").alias("first_name"),
                F.col("_last.hero_name").alias("last_name"))
    )


def serving_vs_topic(topic_events: DataFrame, serving: DataFrame) -> DataFrame:
    """Per match: distinct slots published and served, and which side has it."""

    def slots(df: DataFrame, name: str) -> DataFrame:
        # A single distinct aggregate shuffles once, by match id; the struct
        # keeps a NULL slot as one value.
        return (
            df.where(F.col("match_id").isNotNull())
            .groupBy("match_id")
            .agg(F.count_distinct(F.struct("player_slot")).alias(name))
        )

    joined = slots(topic_events, "topic_slots").join(slots(serving, "served_slots"), "match_id", "full_outer")
    return joined.select(
        "match_id",
        F.coalesce("topic_slots", F.lit(0)).cast("bigint").alias("topic_slots"),
        F.coalesce("served_slots", F.lit(0)).cast("bigint").alias("served_slots"),
        F.when(F.col("topic_slots").isNotNull() & F.col("served_slots").isNotNull(), F.lit("both"))
        .when(F.col("topic_slots").isNotNull(), F.lit("topic_only"))
        .otherwise(F.lit("serving_only"))
        .alias("state"),
    )


def collection_status(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Listed match ids split into collected and failed, with listing and fetch counts.

    Both sides are pre-aggregated per id before the join, so a hot id costs
    one row per task.
    """
    listed = listing.groupBy("match_id").agg(F.count(F.lit(1)).alias("times_listed"))
    fetched = (
        details.where(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(F.count(F.lit(1)).alias("fetches"))
    )
    joined = listed.join(fetched, "match_id", "left")
    return joined.select(
        "match_id",
        F.when(F.col("fetches").isNotNull(), F.lit("collected")).otherwise(F.lit("failed")).alias("status"),
        F.col("times_listed").cast("bigint"),
        F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"),
    )


def batch_select(listing: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` rows of every listing poll by position.

    ``row_number() <= n`` over the poll is planned with a group limit before
    the shuffle, so each task forwards at most ``n`` rows per poll.
    """
    w = Window.partitionBy("poll_id").orderBy("pos")
    return (
        listing.select("poll_id", "pos", "match_id")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .drop("_rn")
    )


def hero_lookup(players: DataFrame, heroes: DataFrame) -> DataFrame:
    """Picked hero ids (not NULL or 0) with their name, catalog flag and pick count.

    ``players`` has one row per players element with a ``hero_id`` column.
    Picks are counted per id first, so the join sees one row per id.
    """
    from arenaflow.operators.joins import broadcast_if_small

    picks = (
        players.where(F.col("hero_id").isNotNull() & (F.col("hero_id") != 0))
        .groupBy("hero_id")
        .agg(F.count(F.lit(1)).alias("picks"))
    )
    dim = broadcast_if_small(heroes.select("hero_id", F.col("hero_name").alias("_name")))
    joined = picks.join(dim, "hero_id", "left")
    return joined.select(
        "hero_id",
        F.coalesce("_name", F.format_string("Unknown Hero (%d)", F.col("hero_id"))).alias("hero_name"),
        F.col("_name").isNotNull().alias("in_catalog"),
        F.col("picks").cast("bigint"),
    )


def document_ids(events: DataFrame) -> DataFrame:
    """Per serving document id: how many events carry it and the latest stamp text."""
    from arenaflow.functions.columns import doc_id

    return (
        events.withColumn("doc_id", doc_id("match_id", "player_slot"))
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("timestamp").alias("latest_timestamp"))
    )


def serving_freshness(events: DataFrame, served: DataFrame) -> DataFrame:
    """Per match id of the topic or the serving table: when it was last downloaded, published and indexed.

    ``published_at`` belongs to the newest download, so a resend can only raise it. Lags are seconds, negative
    where the later step last ran before the earlier one; NULL where either side is missing.
    """
    sent = events.where("match_id is not null").groupBy("match_id").agg(
        F.max(F.when(parse_iso_instant("timestamp").isNotNull(), F.struct(
            parse_iso_instant("timestamp").alias("downloaded_at"), F.col("msg_timestamp").alias("published_at")))).alias("last"))
    stored = served.where("match_id is not null").groupBy("match_id").agg(F.max("indexed_at").alias("indexed_at"))
    both = sent.join(stored, "match_id", "full").select("match_id", "last.downloaded_at", "last.published_at", "indexed_at")

    def lag(later: str, earlier: str) -> Column:
        return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)

    return both.withColumns({"publish_lag_s": lag("published_at", "downloaded_at"), "index_lag_s": lag("indexed_at", "published_at")})
