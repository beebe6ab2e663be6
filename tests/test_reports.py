"""Reports whose results are approximate or checked by property, and plan shapes."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from cabflow import jobs
from cabflow.plans import enrich, marts, quality, raw_reports, reports, staging, zones
from cabflow.sources.inputs import Inputs

T = datetime.datetime


def _enriched(spark, d):
    inputs = Inputs(spark, d)
    return enrich.enrich_trips(staging.stage_trips(inputs.trip_records()), zones.snapshot_zone_history(inputs.zone_revisions()))


def test_approx_distinct_within_five_percent(spark, odd):
    raw = Inputs(spark, odd).trip_records()
    approx = {r.report_month: r.approx_trips for r in raw_reports.approx_distinct_trips_per_month(raw).collect()}
    y = staging.keyed_rows(raw).select(marts.month_start(F.col("pickup_datetime")).alias("m"), "trip_id")
    exact = {r.m: r.n for r in y.groupBy("m").agg(F.count_distinct("trip_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def _rank_ok(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_duration_percentiles_within_rank_error(spark, odd):
    enriched = _enriched(spark, odd)
    out = reports.trip_duration_percentiles(enriched).collect()
    groups = {}
    for r in marts.with_report_month(enriched).where("duration_minutes is not null").select("report_month", "pickup_borough", "duration_minutes").collect():
        groups.setdefault((r.report_month, r.pickup_borough), []).append(r.duration_minutes)
    assert len(out) == len(groups)
    for r in out:
        values = groups[(r.report_month, r.pickup_borough)]
        assert r.trips == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, v)


def test_fare_quartiles_within_rank_error(spark, odd):
    enriched = _enriched(spark, odd)
    groups = {}
    for r in enriched.where("fare_usd is not null and pickup_location_id is not null").select("pickup_location_id", "fare_usd").collect():
        groups.setdefault(r.pickup_location_id, []).append(r.fare_usd)
    for r in reports.fare_percentiles_by_zone(enriched).collect():
        values = groups[r.pickup_location_id]
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(values, q, v)


def test_heavy_hitters(spark, odd):
    enriched = _enriched(spark, odd)
    n = enriched.count()
    exact = {r.pickup_location_id: r["count"] for r in enriched.where("pickup_location_id is not null").groupBy("pickup_location_id").count().collect()}
    out = {r.pickup_location_id: r for r in reports.approx_top_pickup_zones(enriched).collect()}
    for zone_id, c in exact.items():
        if c >= 0.01 * n:
            assert zone_id in out
    for zone_id, r in out.items():
        assert exact[zone_id] >= 0.009 * n and abs(r.approx_trips - exact[zone_id]) <= 0.001 * n
        assert abs(r.share - r.approx_trips / n) < 1e-12


def test_zones_as_of_before_first_run_is_empty(spark, sf001):
    history = zones.snapshot_zone_history(Inputs(spark, sf001).zone_revisions())
    assert zones.zones_as_of(history, T(2000, 1, 1)).count() == 0
    latest = zones.zones_as_of(history, T(2100, 1, 1))
    assert latest.count() == history.where("valid_to is null").count()


def test_quarantine_rules_on_made_up_rows(spark):
    # made-up raw rows, one per rule, plus a clean one
    schema = (
        "source_file string, taxi_type string, landed_at timestamp_ntz, vendorid bigint, tpep_pickup_datetime timestamp_ntz, "
        "tpep_dropoff_datetime timestamp_ntz, pulocationid bigint, fare_amount double"
    )
    land = T(2024, 2, 3)
    p = T(2024, 1, 10, 8)
    rows = [
        ("f", "yellow", land, 1, p, T(2024, 1, 10, 8, 20), 1, 10.0),
        ("f", "yellow", land, 1, None, None, 1, 10.0),
        ("f", "yellow", land, 1, p, T(2024, 1, 10, 7), 1, 10.0),
        ("f", "yellow", land, 1, T(2024, 3, 1), T(2024, 3, 1, 1), 1, 10.0),
        ("f", "yellow", land, 1, T(2008, 5, 1), T(2008, 5, 1, 1), 1, float("nan")),
        ("f", "yellow", land, 1, p, T(2024, 1, 10, 9), 999, -5.0),
    ]
    raw = spark.createDataFrame(rows, schema)
    zone_lookup = spark.createDataFrame([(1,)], "locationid bigint")
    out = [r.reasons for r in quality.trip_quality_quarantine(raw, zone_lookup).collect()]
    assert sorted(out) == sorted(
        [
            ["null_pickup", "null_dropoff"],
            ["dropoff_before_pickup"],
            ["pickup_after_landing"],
            ["pickup_before_2009", "null_fare"],
            ["unknown_pickup_zone"],
        ]
    )
    valid, bad = quality.split_valid(raw, zone_lookup)
    assert valid.count() == 1 and bad.count() == 5
    counts = {r.rule: r.rows for r in quality.rule_counts(bad).collect()}
    assert counts["null_pickup"] == 1 and counts["null_fare"] == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_broadcast_dimension_and_stay_in_the_jvm(spark, sf001):
    enriched = jobs.enrich_trips(spark, sf001)
    plan = _plan(enriched)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for name in ("business_performance", "demand_analysis", "monthly_performance", "trip_analysis", "fare_zscore_anomalies"):
        text = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    raw = Inputs(spark, sf001).trip_records()
    plan = _plan(staging.stage_trips(raw))
    assert "passenger_count" not in plan.split("ReadSchema")[1].split("\n")[0]
    landed = jobs.read_new_landings(spark, sf001, T(2024, 6, 1))
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThan(landed_at" in _plan(landed)


def test_high_water_mark_reaches_the_scan(spark, sf001):
    raw = Inputs(spark, sf001).trip_records()
    rows = staging.keyed_rows(raw).where(F.col("pickup_datetime") > F.lit(T(2024, 6, 1)).cast("timestamp_ntz"))
    plan = _plan(staging.shape(staging.dedupe(rows)))
    assert "GreaterThan(tpep_pickup_datetime" in plan


def test_freshness_rounds_toward_zero_and_compares_exactly(spark):
    schema = "taxi_type string, landed_at timestamp_ntz"
    rows = [("yellow", T(2024, 1, 1, 0, 0)), ("yellow", T(2024, 1, 2, 0, 0)), ("green", T(2024, 1, 3, 1, 30)), ("Green", T(2023, 12, 31, 23, 0))]
    out = {r.taxi_type: r for r in raw_reports.check_source_freshness(spark.createDataFrame(rows, schema), T(2024, 1, 3, 0, 0), 24).collect()}
    assert out["yellow"].latest_landed_at == T(2024, 1, 2) and out["yellow"].age_hours == 24 and out["yellow"].is_stale is False
    assert out["green"].age_hours == -1 and out["green"].is_stale is False  # landed after as_of
    assert out["Green"].age_hours == 49 and out["Green"].is_stale is True


def test_file_month_reports_on_made_up_files(spark, scratch):
    from cabflow.sources import bronze

    schema = (
        "source_file string, taxi_type string, landed_at timestamp_ntz, tpep_pickup_datetime timestamp_ntz, "
        "pickup_datetime timestamp_ntz"
    )
    land = T(2024, 2, 3, 13)
    rows = [
        ("yellow_tripdata_2024-01.parquet", "yellow", land, T(2024, 1, 5), None),
        ("yellow_tripdata_2024-01.parquet", "yellow", land, T(2023, 12, 31, 23, 59), None),
        ("yellow_tripdata_2024-01.parquet", "yellow", land, T(2024, 2, 1), None),
        ("yellow_tripdata_2024-01.parquet", "yellow", land, None, T(2024, 1, 9)),
        ("green_tripdata_2024-01.parquet", "green", land, None, T(2024, 1, 9)),
        ("odd-name.parquet", "green", T(2024, 1, 20), None, T(2024, 1, 9)),
    ]
    raw = spark.createDataFrame(rows, schema)
    late = {r.source_file: r for r in raw_reports.late_row_report(raw).collect()}
    y = late["yellow_tripdata_2024-01.parquet"]
    assert (y.total_rows, y.null_pickup_rows, y.in_month_rows, y.earlier_rows, y.later_rows) == (4, 1, 1, 1, 1)
    odd_file = late["odd-name.parquet"]
    assert odd_file.in_month_rows is None and odd_file.earlier_rows is None and odd_file.total_rows == 1
    lag = {r.source_file: r.lag_hours for r in raw_reports.landing_lag_report(raw).collect()}
    assert lag == {"yellow_tripdata_2024-01.parquet": 61, "green_tripdata_2024-01.parquet": 61}
    bronze.write_bronze(raw, f"{scratch}/b", f"{scratch}/q")
    assert spark.read.parquet(f"{scratch}/q").count() == 1
    assert spark.read.parquet(f"{scratch}/b").count() == 5
