from fractions import Fraction

from pyspark.sql import functions as F

from arenaflow.functions import columns as C
from arenaflow.functions.text import report_line


def _half_up(n: int, d: int, scale: int) -> float:
    q = Fraction(n, d) * 10**scale
    whole = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
    return whole / 10**scale


def test_half_up_ratio_is_exact(spark):
    pairs = [(n, d) for n in range(0, 401, 7) for d in range(1, 201, 3)] + [(1, 8), (23, 160), (2**40 + 5, 2**33 + 1)]
    df = spark.createDataFrame(pairs, "n BIGINT, d BIGINT")
    got = df.select("n", "d", C.half_up_ratio("n", "d", 2).alias("r2"), C.half_up_ratio("n", "d", 0).alias("r0")).collect()
    for r in got:
        assert r.r2 == _half_up(r.n, r.d, 2), (r.n, r.d)
        assert r.r0 == _half_up(r.n, r.d, 0), (r.n, r.d)
    assert spark.range(1).select(C.half_up_ratio(F.lit(5), F.lit(0))).first()[0] is None


def test_python_round_matches_python(spark):
    values = [n / d for n in range(0, 120) for d in range(1, 40)] + [0.125, 2.675, 1.005, 12345.675, 2.5]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    for r in df.select("x", C.python_round("x").alias("r")).collect():
        assert r.r == round(r.x, 2), r.x


def test_kda_rounds_python_style(spark):
    df = spark.createDataFrame([(1, 8, 0), (2, 3, 5), (10, 2, 5), (0, 0, 0)], "k INT, d INT, a INT")
    assert [r[0] for r in df.select(C.kda("k", "d", "a")).collect()] == [0.12, 2.33, 7.5, 0.0]


def test_iso_stamp_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1,)], "x INT").select(
            C.iso_utc(F.to_timestamp(F.lit("2026-03-01T12:00:00.5Z"))).alias("s"),
            C.utc_date(C.parse_iso_instant(F.lit("2026-03-01T23:30:00+00:00"))).alias("d"),
        )
        row = df.first()
        assert row.s == "2026-03-01T12:00:00.500000+00:00"
        assert str(row.d) == "2026-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_iso_instant_requires_offset(spark):
    texts = ["2026-03-01T02:28:01.167750+00:00", "2026-03-01T02:28:01Z", "2026-03-01T02:28:01.1+05:30",
             "2026-03-01T02:28:01", "garbage", "2026-03-01 02:28:01+00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] is not None for r in df.select(C.parse_iso_instant("t")).collect()]
    assert got == [True, True, True, False, False, False]


def test_doc_id_and_message_key(spark):
    df = spark.createDataFrame([(7, 3), (None, 3), (5, None)], "m BIGINT, s INT")
    rows = df.select(C.doc_id("m", "s").alias("d"), C.message_key("m").alias("k")).collect()
    assert [r.d for r in rows] == ["7_3", "None_3", "5_None"]
    assert [bytes(r.k) for r in rows] == [b"7", b"unknown", b"5"]


def test_report_line_layout(spark):
    row = spark.createDataFrame(
        [("Lanternfox", 12, 5, 41.67, 2.25, 3.0, 10.5, 4.12)],
        "hero_name STRING, total_picks BIGINT, total_wins BIGINT, win_rate DOUBLE, avg_kills DOUBLE,"
        " avg_deaths DOUBLE, avg_assists DOUBLE, avg_kda DOUBLE",
    ).select(report_line().alias("line")).first()
    name = "Lanternfox"
    expected = f"{name:<25} {12:>6} {5:>6} {41.67:>6.1f}% {2.25:>4.1f}/{3.0:>4.1f}/{10.5:>4.1f} {4.12:>7.2f}"
    assert row.line == expected


def test_half_up_ratio_property_on_large_values(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    pairs = []

    @settings(max_examples=300, deadline=None)
    @given(st.integers(min_value=-(10**15), max_value=10**15), st.integers(min_value=1, max_value=10**12))
    def collect(n, d):
        pairs.append((n, d))

    collect()
    df = spark.createDataFrame(pairs, "n BIGINT, d BIGINT")
    for r in df.select("n", "d", C.half_up_ratio("n", "d", 2).alias("r")).collect():
        q = Fraction(abs(r.n), r.d) * 100
        whole = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
        expected = (whole if r.n >= 0 else -whole) / 100
        assert r.r == expected, (r.n, r.d)
