"""From raw documents to training sequences: filter, deduplicate at three levels, pack.

Each stage takes (spark, docs, sf_dir) and works on what the one before it kept. All but
the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenaflow.llm.line_dedup import drop_repeated_lines
from arenaflow.llm.packing import pack_corpus
from arenaflow.llm.quality_rules import keep_good
from arenaflow.llm.simhash import keep_one_of_each
from arenaflow.llm.suffix_dedup import drop_repeated_strings
from arenaflow.llm.tables import documents, staged

STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("repeated-string removal", drop_repeated_strings),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read back by the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
