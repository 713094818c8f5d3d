"""A Parquet table whose columns can grow in number and width while its old files stay as they are."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arenaflow.sinks.versioned import VersionedTable

#: For each type the wider ones that hold all its values and that Spark reads from its files.
WIDER = {"tinyint": ("smallint", "int", "bigint", "double"), "smallint": ("int", "bigint", "double"), "int": ("bigint", "double"), "float": ("double",)}


class EvolvingTable:
    """Rows appended under ``root``, read by the last of the recorded schemas.

    A schema change rewrites nothing: rows written before it have NULL in new columns, and their values are widened when read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows = VersionedTable(spark, f"{root.rstrip('/')}/rows")
        self.schemas = VersionedTable(spark, f"{root.rstrip('/')}/schemas", "text")

    def schema(self) -> T.StructType:
        """The current schema; it has no columns before the first change."""
        stored = self.schemas.read()
        return T.StructType() if stored is None else T.StructType.fromJson(json.loads(stored.first().value))

    def change_schema(self, columns: T.StructType) -> bool:
        """Add the ``columns`` that the table lacks and widen those it has; returns whether anything changed.

        Raises ValueError, and leaves the table as it was, if a column's values might not fit the new type.
        """
        current = {f.name: f.dataType for f in self.schema()}
        wanted = dict(current)
        for field in columns:
            old, new = current.get(field.name, field.dataType).simpleString(), field.dataType.simpleString()
            if old != new and new not in WIDER.get(old, ()):
                raise ValueError(f"{field.name} is {old}, which {new} might not hold")
            wanted[field.name] = field.dataType
        if wanted == current:
            return False
        text = T.StructType([T.StructField(name, kind) for name, kind in wanted.items()]).json()
        self.schemas.commit(self.spark.createDataFrame([(text,)], "value STRING").coalesce(1))
        return True

    def append(self, df: DataFrame) -> None:
        """Add the rows of ``df``, which may lack columns. Raises ValueError if one is unknown or wider than the table's."""
        current = {f.name: f.dataType.simpleString() for f in self.schema()}
        for name, kind in df.dtypes:
            if name not in current or (kind != current[name] and current[name] not in WIDER.get(kind, ())):
                raise ValueError(f"the table has no column {name} that holds {kind}")
        self.rows.commit(df)

    def read(self) -> DataFrame:
        """All rows by the current schema."""
        paths = [version.path for version in self.rows.versions()]
        return self.spark.read.schema(self.schema()).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema())
