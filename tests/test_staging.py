"""Staging over several runs: the daily job against the one-pass replay."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from cabflow.plans import staging
from cabflow.plans.staging import compare_tables, replay_landings, stage_increment, staging_table
from cabflow.sources.inputs import Inputs

T = datetime.datetime


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_job_landing_by_landing_equals_replay(spark, sf001, scratch):
    raw = Inputs(spark, sf001).trip_records()
    landings = [r[0] for r in raw.select("landed_at").distinct().orderBy("landed_at").collect()][:8]
    subset = raw.where(F.col("landed_at").isin(landings))
    table = staging_table(spark, f"{scratch}/stage")
    for t in landings:
        stage_increment(table, subset.where(F.col("landed_at") == F.lit(t)))
    assert _rows(table.read().select(*staging.STAGING_COLUMNS)) == _rows(replay_landings(subset))
    # reapplying the last landing changes nothing
    stage_increment(table, subset.where(F.col("landed_at") == F.lit(landings[-1])))
    assert compare_tables(table.read().select(*staging.STAGING_COLUMNS), replay_landings(subset)).count() == 0


def _yellow(spark, rows):
    schema = (
        "taxi_type string, landed_at timestamp_ntz, vendorid bigint, tpep_pickup_datetime timestamp_ntz, "
        "tpep_dropoff_datetime timestamp_ntz, pulocationid bigint, dolocationid bigint, fare_amount double, tip_amount double"
    )
    return spark.createDataFrame(rows, schema)


def test_high_water_mark_keeps_only_newer_rows(spark, scratch):
    land1, land2 = T(2024, 2, 1), T(2024, 3, 1)
    mark = T(2024, 1, 15, 12)
    first = _yellow(spark, [("yellow", land1, 1, mark, mark, 1, 1, 5.0, 0.0)])
    second = _yellow(
        spark,
        [
            ("yellow", land2, 1, mark - datetime.timedelta(hours=1), None, 1, 1, 1.0, 0.0),
            ("yellow", land2, 2, mark, None, 1, 1, 2.0, 0.0),
            ("yellow", land2, 1, mark + datetime.timedelta(hours=1), None, 1, 1, 3.0, 0.0),
            ("yellow", land2, 1, None, None, 1, 1, 4.0, 0.0),
        ],
    )
    table = staging_table(spark, f"{scratch}/hw")
    stage_increment(table, first)
    stage_increment(table, second)
    assert sorted(float(r.fare_usd) for r in table.read().collect()) == [3.0, 5.0]
    # an empty target loads everything, NULL pickups included
    fresh = staging_table(spark, f"{scratch}/hw2")
    stage_increment(fresh, second)
    assert fresh.read().count() == 4
    assert _rows(replay_landings(first.unionByName(second)).select("fare_usd")) == _rows(table.read().select("fare_usd"))


def test_dedupe_keeps_highest_fare_among_ties(spark):
    t = T(2024, 1, 1, 10)
    raw = _yellow(spark, [(" Yellow", t, 1, t, t, 1, 2, 10.0, 1.0), ("yellow", t, 1, t, t, 1, 2, 11.0, 1.0), ("green", t, 1, t, t, 1, 2, 99.0, 1.0)])
    out = staging.stage_trips(raw).collect()
    assert len(out) == 1 and float(out[0].fare_usd) == 11.0 and out[0].day_of_week == "Mon" and out[0].pickup_hour == 10


def test_rerun_check_is_empty(spark, sf001, scratch):
    raw = Inputs(spark, sf001).trip_records()
    assert staging.staging_rerun_check(raw, f"{scratch}/rerun").count() == 0


def test_landing_mark_is_stored_after_processing(spark, sf001, scratch):
    from cabflow.sources.trips import process_new_landings, read_landing_mark

    raw = Inputs(spark, sf001).trip_records()
    landings = [r[0] for r in raw.select("landed_at").distinct().orderBy("landed_at").collect()]
    first_half = raw.where(F.col("landed_at") <= F.lit(landings[len(landings) // 2]))
    seen = []

    def failing(rows):
        raise RuntimeError("processing failed")

    state = f"{scratch}/mark"
    try:
        process_new_landings(spark, first_half, state, failing)
    except RuntimeError:
        pass
    assert read_landing_mark(spark, state) is None
    process_new_landings(spark, first_half, state, lambda rows: seen.append(rows.count()))
    assert read_landing_mark(spark, state) == landings[len(landings) // 2]
    process_new_landings(spark, raw, state, lambda rows: seen.append(rows.count()))
    assert seen == [first_half.count(), raw.count() - first_half.count()]
    process_new_landings(spark, raw, state, lambda rows: seen.append(rows.count()))
    assert len(seen) == 2 and read_landing_mark(spark, state) == landings[-1]


def test_validate_and_stage_passes_only_valid_rows(spark, sf001, scratch):
    from cabflow.plans import quality

    inputs = Inputs(spark, sf001)
    table = staging_table(spark, f"{scratch}/vs")
    quality.validate_and_stage(table, inputs.trip_records(), inputs.zone_lookup(), f"{scratch}/q", f"{scratch}/c", "1")
    bad = spark.read.parquet(f"{scratch}/q")
    valid, _ = quality.split_valid(inputs.trip_records(), inputs.zone_lookup())
    assert table.read().count() == staging.stage_trips(valid).count()
    assert bad.count() == quality.trip_quality_quarantine(inputs.trip_records(), inputs.zone_lookup()).count()
    counts = {r.rule: r.rows for r in spark.read.parquet(f"{scratch}/c").collect()}
    assert counts.get("null_pickup", 0) == bad.where(F.array_contains("reasons", "null_pickup")).count()


def test_trips_are_grouped_without_shuffling_their_keys(spark):
    pickups = ["2024-03-10 02:30:05.123", "2024-03-10 02:30:05.123999", "2024-03-10 02:30:05.124", "2024-03-10 03:30:05.123", "1969-12-31 23:59:59.9995", "1969-12-31 23:59:59.999", None, None]
    rows = [("yellow", v, p, 1.0 * i) for i, p in enumerate(pickups) for v in (1, None)]
    raw = spark.createDataFrame(rows, "taxi_type string, vendorid bigint, pickup string, fare_amount double")
    raw = raw.withColumn("tpep_pickup_datetime", F.col("pickup").cast("timestamp_ntz")).drop("pickup")
    staged = staging.stage_trips(raw)
    expected = staging.shape(staging.dedupe(staging.keyed_rows(raw)))
    assert sorted(map(str, staged.collect())) == sorted(map(str, expected.collect()))
    assert staged.count() == 10
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    assert "md5" in plan.split("Aggregate")[0] and "md5" not in plan.split("Aggregate")[1]
