from arenaflow.operators.events import events_only, player_events
from arenaflow.sinks.external import publish_events, write_keyed
from arenaflow.sinks.versioned import VersionedTable
from arenaflow.sources import topic
from tests.golden import heroes_df, matches_df


def test_publish_without_broker_lands_in_the_message_table(spark, scratch_dir):
    events = events_only(player_events(matches_df(spark), heroes_df(spark), "fetched_at"))
    table = VersionedTable(spark, f"{scratch_dir}/topic")
    version = publish_events(events, table=table, version=0)
    assert version.rows == events.count()
    back = topic.decoded_events(table.read(), keep=()).count()
    assert back == events.count()


def test_keyed_write_without_connector_commits_a_version(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "hero_id INT, hero_name STRING")
    table = VersionedTable(spark, f"{scratch_dir}/keyed")
    assert write_keyed(df, "hero_id", table=table).rows == 2
    assert write_keyed(df.limit(1), "hero_id", table=table).version == 1
