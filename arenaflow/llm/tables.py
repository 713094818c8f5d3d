"""Reading the corpus tables and staging intermediate ones where every executor sees them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.sinks.workspace import run_folder


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def text_of(name: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder of the shared checkpoint folder and read back.

    Later steps re-read the files, so a lost executor costs a re-read and not
    the work before them.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Tells documents apart even where ids are null or repeated, and sorts like the id.

    Rows with one id and text have one key: they are the same document.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_of(text_col)).alias("text"))


def fold(id_col: str, folds: int) -> Column:
    """A document's fold from 0 to ``folds`` - 1, by a checksum of its id; null ids have none."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))
