"""Strict parsing: surrounding white space ignored, impossible values and foreign formats rejected."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from crmfunnel.functions.parsing import parse_date, parse_int, parse_long, parse_premium, parse_timestamp, unparseable
from crmfunnel.functions.rates import half_up_ratio, pct


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_integers(spark):
    values = [" 42 ", "+5", "-30", "45s", "", None, "9" * 20, "\t7\n", "1.0", "0x10"]
    assert _one(spark, values, parse_long) == [42, 5, -30, None, None, None, None, 7, None, None]
    assert _one(spark, ["2147483648", "2147483647"], parse_int) == [None, 2147483647]


def test_unparseable_tells_blank_from_bad(spark):
    values = ["", "  ", None, "12", "12x"]
    assert _one(spark, values, lambda c: unparseable(c, parse_long(c))) == [False, False, False, False, True]


def test_timestamps(spark):
    values = [
        "2026-02-28 10:00:00",
        " 2026-02-28 10:00:00 ",
        "2026-02-30 10:00:00",
        "2026-02-28 24:00:00",
        "2026-13-01 10:00:00",
        "15/03/2025 09:30",
        "2026-02-28",
        "2026-02-28 10:00:00 junk",
    ]
    got = _one(spark, values, parse_timestamp)
    ok = dt.datetime(2026, 2, 28, 10)
    assert got == [ok, ok, None, None, None, None, None, None]
    raw = _one(spark, ["2026-02-28", " 2026-02-28"], lambda c: parse_timestamp(c, trim=False, allow_date=True))
    assert raw == [dt.datetime(2026, 2, 28), None]


def test_dates(spark):
    got = _one(spark, ["2025-11-31", "12/06/2026", "2025-11-30", "2025-11-30 10:00:00"], parse_date)
    assert got == [None, None, dt.date(2025, 11, 30), None]


def test_premiums_round_half_away_from_zero(spark):
    values = ["849,90", "12.345", "-0.005", "450", "-500", "1e3", ".5", "7."]
    got = _one(spark, values, parse_premium)
    expected = [None, Decimal("12.35"), Decimal("-0.01"), Decimal("450.00"), Decimal("-500.00"), None,
                Decimal("0.50"), Decimal("7.00")]
    assert got == expected


def test_pct_is_exact_for_every_small_ratio(spark):
    pairs = [(a, b) for b in range(1, 121) for a in range(0, b + 1)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = {(r.a, r.b): r.p for r in df.select("a", "b", pct(F.col("a"), F.col("b")).alias("p")).collect()}
    for a, b in pairs:
        want = (Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[(a, b)] == want, (a, b)
    zero = spark.createDataFrame([(0, 0)], "a long, b long").select(pct(F.col("a"), F.col("b"))).first()[0]
    assert zero == Decimal("0.00")


def test_signed_ratio(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("2.50"), Decimal("-2.50"), Decimal("2.33"), None]
