"""Property tests: column functions against plain-Python statements of the rules."""

from __future__ import annotations

import datetime
import hashlib
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabflow.functions import duration_minutes, format_currency
from cabflow.functions.keys import NULL_KEY_MARKER, trip_key

times = st.datetimes(min_value=datetime.datetime(2001, 1, 1), max_value=datetime.datetime(2039, 12, 31))
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _key(vendor, ts):
    v = NULL_KEY_MARKER if vendor is None else str(vendor)
    t = NULL_KEY_MARKER if ts is None else ts.strftime("%Y-%m-%d %H:%M:%S.") + f"{ts.microsecond // 1000:03d}"
    return hashlib.md5(f"{v}-{t}".encode()).hexdigest()


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 10**12)), st.one_of(st.none(), times)), min_size=1, max_size=30))
def test_trip_key_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "v bigint, ts timestamp_ntz")
    got = [r[0] for r in df.select(trip_key(F.col("v"), F.col("ts"))).collect()]
    assert got == [_key(v, t) for v, t in rows]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False), st.decimals("-99999", "99999", places=3).map(float)), min_size=1, max_size=30))
def test_format_currency_matches_decimal_rounding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(format_currency(F.col("x"))).collect()]
    want = [None if v is None else Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for v in values]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(times, times), min_size=1, max_size=30))
def test_duration_counts_boundaries(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(duration_minutes(F.col("a"), F.col("b"))).collect()]

    def floor_minute(t):
        return t.replace(second=0, microsecond=0)

    want = [int((floor_minute(b) - floor_minute(a)).total_seconds() // 60) for a, b in pairs]
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.decimals("-99999.999", "99999.999", places=3).map(float)), min_size=1, max_size=30))
def test_clean_fare_matches_decimal_rounding(spark, values):
    from cabflow.functions import clean_fare

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(clean_fare(F.col("x"))).collect()]
    want = [float(Decimal(repr(0.0 if v is None else v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for v in values]
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-10**12, 10**12)), min_size=1, max_size=30), st.integers(0, 4))
def test_cents_to_dollars_matches_decimal(spark, cents, precision):
    from cabflow.functions import cents_to_dollars

    df = spark.createDataFrame([(c,) for c in cents], "c bigint")
    got = [r[0] for r in df.select(cents_to_dollars(F.col("c"), precision)).collect()]
    step = Decimal(1).scaleb(-precision)
    want = [None if c is None else (Decimal(c) / 100).quantize(step, rounding=ROUND_HALF_UP) for c in cents]
    assert got == want
