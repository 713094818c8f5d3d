import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arenaflow.plans import collector_jobs, serving_jobs
from arenaflow.sinks.evolving import EvolvingTable


def test_old_and_new_rows_read_together_and_narrowing_is_refused(spark, scratch_dir):
    table = EvolvingTable(spark, scratch_dir)
    assert table.change_schema(StructType.fromDDL("a INT, b STRING, c BIGINT, f FLOAT"))
    table.append(spark.createDataFrame([(1, "é ", 3, 0.5), (None, None, None, None)], "a INT, b STRING, c BIGINT, f FLOAT"))
    for change, changes in (("a BIGINT, d INT, f DOUBLE", True), ("a BIGINT, d INT", False)):
        assert table.change_schema(StructType.fromDDL(change)) == changes
    for narrow in ("c INT", "b INT", "new INT, a INT"):
        with pytest.raises(ValueError):
            table.change_schema(StructType.fromDDL(narrow))
    with pytest.raises(ValueError):
        table.append(spark.createDataFrame([(1,)], "e INT"))
    table.append(spark.createDataFrame([(1 << 40, 7)], "a BIGINT, d INT"))
    assert table.schema().simpleString() == "struct<a:bigint,b:string,c:bigint,f:double,d:int>"
    rows = sorted(map(str, map(tuple, table.read().collect())))
    assert rows == sorted(map(str, [(1, "é ", 3, 0.5, None), (None,) * 5, (1 << 40, None, None, None, 7)]))


def test_events_join_the_widened_table(spark, data_root):
    folder = f"{data_root}/odd"
    found = serving_jobs.event_schema_change(spark, folder)
    old, new = serving_jobs.serving(spark, folder), collector_jobs.player_events(spark, folder)
    assert found.count() == old.count() + new.count() and dict(found.dtypes)["hero_damage"] == "bigint"
    players = collector_jobs.details(spark, folder).select(F.explode("players").alias("p")).where("p.hero_id <> 0")
    for column in ("leaver_status", "net_worth"):
        assert found.agg(F.sum(column), F.count(column)).first() == players.agg(F.sum(f"p.{column}"), F.count(f"p.{column}")).first()
    assert found.agg(F.sum("hero_damage")).first()[0] == sum(df.agg(F.sum("hero_damage")).first()[0] for df in (old, new))
