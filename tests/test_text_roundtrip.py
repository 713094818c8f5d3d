"""Encoding and rendering with awkward text, checked against plain Python."""

from arenaflow.functions.text import log_line
from arenaflow.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from arenaflow.sources import topic
from arenaflow.sources.topic import encode_messages

# Made-up player names chosen to stress escaping and padding.
NAMES = ['quote " inside', "back\\slash", "new\nline", "tab\there", "pipe | name", "emoji 🙂 name",
         "ñandú", "中文名字", "", "   ", "x" * 300, "\u0000nul", "</script>"]


def _events(spark):
    rows = []
    for i, name in enumerate(NAMES):
        row = {c: None for c in EVENT_COLUMNS}
        row.update(timestamp="2026-03-01T00:00:00.000000+00:00", event_type="MATCH_END", match_id=i if i % 3 else None,
                   player_name=name, hero_name=name[::-1], player_slot=i, team="Radiant", result="WIN",
                   kills=i, deaths=None if i % 4 == 0 else 1, assists=2, kda=round(i / 3, 2), duration=100 * i,
                   radiant_win=bool(i % 2))
        rows.append(row)
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_encode_decode_identity_with_awkward_text(spark):
    events = _events(spark)
    back = topic.decoded_events(encode_messages(events), keep=()).select(*EVENT_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, events.collect()), key=repr)


def _python_line(e):
    return (
        f"{e['timestamp']} | {e['event_type']} | match_id={e['match_id']} | hero={e['hero_name']} | "
        f"player={e['player_name']} | team={e['team']} | kills={e['kills']} | deaths={e['deaths']} | "
        f"assists={e['assists']} | kda={e['kda']} | gpm={e['gpm']} | xpm={e['xpm']} | "
        f"result={e['result']} | duration={e['duration']}s"
    )


def test_log_lines_match_python_rendering(spark):
    events = _events(spark)
    got = sorted(r.line for r in events.select(log_line().alias("line")).collect())
    want = sorted(_python_line(r.asDict()) for r in events.collect())
    assert got == want
