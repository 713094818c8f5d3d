"""The hero dimension: hero id -> display name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.sources.tables import read_table_or_none

HERO_DIM_DDL = "hero_id INT, hero_name STRING"


def hero_dimension(
    spark: SparkSession,
    catalog: DataFrame | None,
    fallback: Iterable[tuple[int, str]] = (),
) -> DataFrame:
    """``(hero_id, hero_name)`` from the catalog, or the fallback list as a whole.

    The catalog wins whenever it has rows; a missing or empty catalog gives
    exactly the fallback. The two are never merged. The catalog is unique on
    ``hero_id``; a fallback with a repeated id keeps its smallest name so the
    output stays unique.
    """
    if catalog is not None and not catalog.isEmpty():
        return catalog.select(F.col("hero_id").cast("int"), F.col("localized_name").alias("hero_name"))
    fb = spark.createDataFrame(list(fallback), HERO_DIM_DDL)
    return fb.groupBy("hero_id").agg(F.min("hero_name").alias("hero_name"))


def load_hero_dimension(
    spark: SparkSession, catalog_path: str, fallback: Iterable[tuple[int, str]] = ()
) -> DataFrame:
    """Read the hero catalog at ``catalog_path`` (Parquet) and build the dimension."""
    return hero_dimension(spark, read_table_or_none(spark, catalog_path), fallback)
