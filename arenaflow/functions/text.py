"""Text renderings of events and statistics: log lines, report lines, JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arenaflow.functions.columns import py_text
from arenaflow.schemas import EVENT_COLUMNS


def _pad_left(text: Column, width: int) -> Column:
    # lpad cuts longer text; widen to the text's length so nothing is cut.
    return F.lpad(text, F.greatest(F.char_length(text), F.lit(width)), " ")


def _pad_right(text: Column, width: int) -> Column:
    return F.rpad(text, F.greatest(F.char_length(text), F.lit(width)), " ")


def _fixed(x: Column, decimals: int) -> Column:
    """Fixed-point text rounding the double's exact value, ties to even."""
    return F.coalesce(F.regexp_replace(F.format_number(x, decimals), ",", ""), F.lit("None"))


def log_line(df_cols: dict[str, Column] | None = None) -> Column:
    """The collector's pipe-separated log line of one event.

    ``timestamp | event_type | match_id=.. | hero=.. | player=.. | team=.. |
    kills=.. | deaths=.. | assists=.. | kda=.. | gpm=.. | xpm=.. | result=.. |
    duration=..s``; NULL prints as None and strings are inserted unchanged.
    """
    c = df_cols or {name: F.col(name) for name in EVENT_COLUMNS}
    parts = [
        py_text(c["timestamp"]), F.lit(" | "), py_text(c["event_type"]),
        F.lit(" | match_id="), py_text(c["match_id"]),
        F.lit(" | hero="), py_text(c["hero_name"]),
        F.lit(" | player="), py_text(c["player_name"]),
        F.lit(" | team="), py_text(c["team"]),
        F.lit(" | kills="), py_text(c["kills"]),
        F.lit(" | deaths="), py_text(c["deaths"]),
        F.lit(" | assists="), py_text(c["assists"]),
        F.lit(" | kda="), py_text(c["kda"]),
        F.lit(" | gpm="), py_text(c["gpm"]),
        F.lit(" | xpm="), py_text(c["xpm"]),
        F.lit(" | result="), py_text(c["result"]),
        F.lit(" | duration="), py_text(c["duration"]), F.lit("s"),
    ]
    return F.concat(*parts)


def report_line() -> Column:
    """Fixed-width line of the top-heroes report.

    Name left-aligned in 25, picks and wins right-aligned in 6, win rate with
    one decimal in 6 and a percent sign, K/D/A with one decimal in 4 each, and
    KDA with two decimals in 7. Longer values are never cut.
    """
    return F.concat(
        _pad_right(py_text("hero_name"), 25), F.lit(" "),
        _pad_left(py_text("total_picks"), 6), F.lit(" "),
        _pad_left(py_text("total_wins"), 6), F.lit(" "),
        _pad_left(_fixed(F.col("win_rate"), 1), 6), F.lit("% "),
        _pad_left(_fixed(F.col("avg_kills"), 1), 4), F.lit("/"),
        _pad_left(_fixed(F.col("avg_deaths"), 1), 4), F.lit("/"),
        _pad_left(_fixed(F.col("avg_assists"), 1), 4), F.lit(" "),
        _pad_left(_fixed(F.col("avg_kda"), 2), 7),
    )


def event_json() -> Column:
    """The event as one JSON object with all 27 keys, NULLs written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]), {"ignoreNullFields": "false"})
