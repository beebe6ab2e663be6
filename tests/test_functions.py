"""Column functions: keys, money, time and flags on small hand-made rows."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cabflow.functions import (
    cents_to_dollars,
    clean_fare,
    day_name,
    duration_minutes,
    flag_band,
    flag_threshold,
    format_currency,
    month_start,
    net_profit,
    pickup_hour,
    ratio_to_cents,
    seconds_between,
)
from cabflow.functions.keys import timestamp_text, trip_key

T = datetime.datetime


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_trip_key_known_values(spark):
    out = _one(
        spark,
        [(1, T(2024, 1, 1, 10, 0, 59)), (None, None)],
        "v bigint, ts timestamp_ntz",
        trip_key(F.col("v"), F.col("ts")),
    )
    assert out == ["ffba77f1fad21f49cba2125c45a05872", "92fd475bc0821b474d4c2da142257152"]


def test_timestamp_text_cuts_to_millis_and_keeps_null(spark):
    out = _one(
        spark,
        [(T(2024, 3, 10, 2, 30, 5, 123999),), (None,)],
        "ts timestamp_ntz",
        timestamp_text(F.col("ts")),
    )
    assert out == ["2024-03-10 02:30:05.123", None]


def test_format_currency_rounds_half_away_on_shortest_form(spark):
    out = _one(spark, [(1.005,), (-2.675,), (float("nan"),), (None,)], "x double", format_currency(F.col("x")))
    assert out == [Decimal("1.01"), Decimal("-2.68"), None, None]


def test_format_currency_out_of_range_fails(spark):
    df = spark.createDataFrame([(1e15,)], "x double").select(format_currency(F.col("x")))
    with pytest.raises(Exception):
        df.collect()


def test_cents_and_clean_fare(spark):
    assert _one(spark, [(12345,), (-5,), (None,)], "c bigint", cents_to_dollars(F.col("c"))) == [
        Decimal("123.45"),
        Decimal("-0.05"),
        None,
    ]
    assert _one(spark, [(12345,)], "c bigint", cents_to_dollars(F.col("c"), 0)) == [Decimal("123")]
    out = _one(spark, [(None,), (1.005,), (float("nan"),)], "x double", clean_fare(F.col("x")))
    assert out[0] == 0.0 and out[1] == 1.01 and out[2] != out[2]


def test_duration_counts_minute_boundaries(spark):
    rows = [
        (T(2024, 1, 1, 10, 0, 59), T(2024, 1, 1, 10, 1, 1)),
        (T(2024, 1, 1, 10, 1, 1), T(2024, 1, 1, 10, 0, 59)),
        (T(2024, 1, 1, 10, 0, 0), None),
        (T(2023, 12, 31, 23, 59, 0), T(2024, 1, 1, 0, 1, 0)),
    ]
    out = _one(spark, rows, "a timestamp_ntz, b timestamp_ntz", duration_minutes(F.col("a"), F.col("b")))
    assert out == [1, -1, None, 2]


def test_time_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(T(2024, 3, 10, 2, 30, 0), T(2024, 3, 10, 3, 0, 10))]
        df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        r = df.select(
            duration_minutes(F.col("a"), F.col("b")).alias("d"),
            pickup_hour(F.col("a")).alias("h"),
            day_name(F.col("a")).alias("w"),
            month_start(F.col("a")).alias("m"),
            timestamp_text(F.col("a")).alias("t"),
            seconds_between(F.col("a"), F.col("b")).alias("s"),
        ).first()
        assert (r.d, r.h, r.w, r.m, r.t, r.s) == (30, 2, "Sun", T(2024, 3, 1), "2024-03-10 02:30:00.000", 1810)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_flags(spark):
    fares = [(Decimal("200.00"),), (Decimal("200.01"),), (None,)]
    assert _one(spark, fares, "f decimal(16,2)", flag_threshold(F.col("f"), 200)) == [False, True, False]
    fares = [(Decimal("100.00"),), (Decimal("100.01"),), (None,)]
    assert _one(spark, fares, "f decimal(16,2)", flag_threshold(F.col("f"), 100)) == [False, True, False]
    band = [(Decimal(v),) for v in ("50.00", "50.01", "499.99", "500.00")] + [(None,)]
    assert _one(spark, band, "f decimal(16,2)", flag_band(F.col("f"), 50, 500)) == [False, True, True, False, False]
    assert _one(spark, [(Decimal("10.00"),), (None,)], "f decimal(16,2)", net_profit(F.col("f"))) == [8.5, None]


def test_ratio_to_cents_counts_null_fares_in_divisor(spark):
    rows = [(Decimal("10.00"), 2), (Decimal("20.01"), 2), (Decimal("-0.03"), 2), (None, 3), (Decimal("2.01"), 2)]
    out = _one(spark, rows, "t decimal(26,2), n bigint", ratio_to_cents(F.col("t"), F.col("n")))
    assert out == [Decimal("5.00"), Decimal("10.01"), Decimal("-0.02"), None, Decimal("1.01")]


def test_clean_fare_rounds_once_and_keeps_infinity(spark):
    rows = [(14.354999999999999,), (-1.005,), (float("inf"),), (1e300,)]
    out = [r[0] for r in spark.createDataFrame(rows, "x double").select(clean_fare(F.col("x"))).collect()]
    assert out == [14.35, -1.01, float("inf"), 1e300]
