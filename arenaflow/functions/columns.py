"""Scalar Column helpers: rounding, KDA, team and result, stamps and ids.

All helpers return JVM-side expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# An ISO-8601 instant with an optional fraction and a required offset (+00:00 or Z).
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

_DEC = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(n: Column | str, d: Column | str, scale: int = 2) -> Column:
    """Exact ``n / d`` of two integers, rounded half away from zero to ``scale`` decimals.

    Only integer (decimal) arithmetic is used, so the result is the rounding of
    the exact rational mean, whatever order the sum and count were accumulated
    in. A double mean rounded afterwards can miss a tie by one unit. NULL when
    ``d`` is 0 or NULL, or ``n`` is NULL.
    """
    n, d = _col(n).cast(_DEC), _col(d).cast(_DEC)
    two_unit = F.lit(2 * 10**scale).cast(_DEC)
    num = F.abs(n) * two_unit + d
    den = d * F.lit(2).cast(_DEC)
    # floor(num / den) for num >= 0 and den > 0, computed exactly.
    whole = ((num - F.pmod(num, den)) / den).cast("bigint")
    signed = F.when(n < 0, -whole).otherwise(whole)
    return F.when(d > 0, signed.cast("double") / F.lit(float(10**scale)))


def python_round(x: Column | str, scale: int = 2) -> Column:
    """Round a double the way Python's ``round(x, scale)`` does.

    Python rounds the double's exact binary value, exact ties to even;
    ``format_number`` does the same (Spark's ``round`` is half-up on the
    decimal text, and differs on values such as 0.125 or 2.675).
    """
    return F.regexp_replace(F.format_number(_col(x), scale), ",", "").cast("double")


def kda(kills: Column | str, deaths: Column | str, assists: Column | str) -> Column:
    """(kills + assists) / max(deaths, 1), rounded Python-style to 2 decimals."""
    ratio = (_col(kills) + _col(assists)).cast("double") / F.greatest(_col(deaths), F.lit(1)).cast("double")
    return python_round(ratio, 2)


def team(player_slot: Column | str) -> Column:
    """Slots below 128 play for Radiant, the rest for Dire."""
    return F.when(_col(player_slot) < 128, F.lit("Radiant")).otherwise(F.lit("Dire"))


def result(team_col: Column | str, radiant_win: Column | str) -> Column:
    """WIN or LOSS from the player's side; UNKNOWN when the outcome is NULL."""
    rw = _col(radiant_win)
    return (
        F.when(rw.isNull(), F.lit("UNKNOWN"))
        .when((_col(team_col) == F.lit("Radiant")) == rw, F.lit("WIN"))
        .otherwise(F.lit("LOSS"))
    )


def utc_wall(ts: Column | str) -> Column:
    """The UTC date and time of a TIMESTAMP, counted from its instant.

    Going through local time would be ambiguous in the hour that repeats when clocks go back.
    """
    seconds = F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def iso_utc(ts: Column | str) -> Column:
    """A TIMESTAMP as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``, whatever the session time zone."""
    return F.concat(F.date_format(utc_wall(ts), ISO_MICROS), F.lit("+00:00"))


def parse_iso_instant(text: Column | str) -> Column:
    """An ISO-8601 instant with a required offset; NULL when the text does not parse."""
    return F.try_to_timestamp(_col(text), F.lit(ISO_INSTANT_PATTERN))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.to_date(utc_wall(ts))


def run_stamp() -> str:
    """One ISO-8601 UTC stamp for a run, taken once on the driver."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def py_text(c: Column | str) -> Column:
    """Text of a value as Python's ``str`` prints it: NULL as None, booleans as True/False."""
    c = _col(c)
    return F.coalesce(c.cast("string"), F.lit("None"))


def doc_id(match_id: Column | str, player_slot: Column | str) -> Column:
    """Serving document id ``<match_id>_<player_slot>``, a NULL part written as None."""
    return F.concat(py_text(match_id), F.lit("_"), py_text(player_slot))


def message_key(match_id: Column | str) -> Column:
    """Topic message key: the match id as UTF-8 text, or ``unknown``."""
    return F.encode(F.coalesce(_col(match_id).cast("string"), F.lit("unknown")), "UTF-8")


def with_evaluated_once(df, expr: Column, name: str):
    """Add ``expr`` as column ``name``, computed exactly once per row.

    Catalyst may copy a projected expression into every later use (filters
    pushed below the projection, field extractions), which for a JSON parse
    means parsing the same text once per extracted field. Producing the value
    from a one-element generator pins it to a single evaluation.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
