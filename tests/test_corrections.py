"""Corrections of stored tables against building them anew."""

from __future__ import annotations

from datetime import datetime as T

import pytest
from pyspark.sql import functions as F

from cabflow.operators.compare import compare_tables
from cabflow.operators.tables import SchemaChangeError
from cabflow.plans import corrections, enrich, fleet, marts, staging, versions, zones
from cabflow.plans.build import Build
from cabflow.plans.layers import Layers
from cabflow.sources.inputs import Inputs

FIGURES = ["report_month", "pickup_borough", "total_trips", "total_revenue"]


def _rows(df):
    return sorted(tuple((x is None, str(x)) for x in r) for r in df.collect())


def _few_months(raw):
    """Trips of three months and those without a pickup: tables with few partitions."""
    pickup = F.col("tpep_pickup_datetime")
    return raw.where(pickup.isNull() | pickup.between(F.lit("2024-02-01").cast("timestamp_ntz"), F.lit("2024-05-01").cast("timestamp_ntz")))


def _equals_new_build(build, raw, revisions):
    history = zones.snapshot_zone_history(revisions)
    enriched = enrich.enrich_trips(staging.stage_trips(raw), history)
    assert _rows(build.history.read().select(history.columns)) == _rows(history)
    for found in (build.enriched.read(), build.layers.read("silver", "enrich_trips").drop("pickup_month")):
        assert _rows(found) == _rows(enriched)
    assert _rows(build.layers.read("gold", "business_performance").select(FIGURES)) == _rows(marts.business_performance(enriched).select(FIGURES))


def test_zone_revision_reaches_trips_and_marts(spark, odd, scratch):
    inputs = Inputs(spark, odd)
    raw, revisions = _few_months(inputs.trip_records()), inputs.zone_revisions()
    times = [r[0] for r in revisions.select("revised_at").distinct().orderBy("revised_at").collect()]
    build = Build(Layers(spark, scratch, env="prod", prefix="cz_"))
    build.snapshot(revisions.where(F.col("revised_at") < F.lit(times[2])))
    build.refresh(raw)
    build.mart("demand_analysis")
    first = _rows(corrections.apply_zone_revision(build, revisions, times[2]))
    upto = revisions.where(F.col("revised_at") <= F.lit(times[2]))
    _equals_new_build(build, raw, upto)
    opened = zones.snapshot_zone_history(upto).where(F.col("valid_from") == F.lit(times[2]))
    assert len(first) == opened.count() > 0
    assert _rows(corrections.apply_zone_revision(build, revisions, times[2])) == first
    _equals_new_build(build, raw, upto)


def test_withdrawn_file_is_gone_and_replaced_trips_are_back(spark, scratch):
    schema = (
        "source_file string, taxi_type string, landed_at timestamp_ntz, vendorid bigint, tpep_pickup_datetime timestamp_ntz, "
        "tpep_dropoff_datetime timestamp_ntz, pulocationid bigint, dolocationid bigint, fare_amount double, tip_amount double"
    )
    l1, l2, jan, far = T(2024, 2, 1), T(2024, 3, 1), T(2024, 1, 5, 8), T(2038, 1, 1)
    # made-up trips: the second file corrects one, repeats one, and alone holds a far-off month and a null pickup
    rows = [
        ("good", "yellow", l1, 1, jan, T(2024, 1, 5, 9), 1, 1, 10.0, 0.0), ("good", "yellow", l1, 2, jan, None, 1, 1, 5.0, 0.0),
        ("bad", "yellow", l2, 1, jan, T(2024, 1, 5, 10), 1, 1, 12.0, 0.0), ("bad", "yellow", l2, 2, jan, None, 1, 1, 5.0, 0.0),
        ("bad", "yellow", l2, 1, far, None, 1, 1, 7.0, 0.0), ("bad", "yellow", l2, 1, None, None, 1, 1, 7.0, 0.0),
    ]
    revisions = spark.createDataFrame([(l1, 1, "West", "Dock", "x")], "revised_at timestamp_ntz, locationid bigint, borough string, zone string, service_zone string")
    layers = Layers(spark, scratch, env="prod", prefix="cw_")
    build = Build(layers)
    layers.save("bronze", "trips", spark.createDataFrame(rows, schema), ["source_file"])
    build.snapshot(revisions)
    build.refresh(layers.read("bronze", "trips"))
    report = corrections.withdraw_file(build, layers.table_name("bronze", "trips"), "bad").collect()
    assert sorted((r.effect, str(r.pickup_datetime), str(r.old_fare_usd), str(r.new_fare_usd)) for r in report) == [
        ("removed", str(far), "7.00", "None"), ("removed", "None", "7.00", "None"), ("restored", str(jan), "12.00", "10.00")
    ]
    left = spark.createDataFrame(rows[:2], schema)
    _equals_new_build(build, left, revisions)
    assert layers.read("bronze", "trips").count() == 2
    assert corrections.withdraw_file(build, layers.table_name("bronze", "trips"), "bad").count() == 0
    build.refresh(layers.read("bronze", "trips"))
    _equals_new_build(build, left, revisions)


def test_added_columns_are_filled_and_loaded_later(spark, sf001, scratch):
    raw = _few_months(Inputs(spark, sf001).trip_records())
    early = raw.where("tpep_pickup_datetime < timestamp_ntz'2024-03-20 00:00:00'")
    table = staging.staging_table(spark, f"{scratch}/t")
    table.overwrite(staging.stage_trips(early))
    before = _rows(table.read())
    for _ in range(2):
        staging.add_columns(table, early, ["trip_distance", "payment_type"])
        assert table.read().columns == [*staging.STAGING_COLUMNS, "trip_distance", "payment_type"]
        assert _rows(table.read().select(staging.STAGING_COLUMNS)) == before
    kept = table.read().where("trip_distance IS NOT NULL")
    known = early.select(F.col("tpep_pickup_datetime").alias("pickup_datetime"), "trip_distance", "payment_type").distinct()
    assert kept.count() > 0 and kept.join(known, ["pickup_datetime", "trip_distance", "payment_type"], "left_anti").where("payment_type IS NOT NULL").count() == 0
    later = raw.where("tpep_pickup_datetime >= timestamp_ntz'2024-03-20 00:00:00'")
    with pytest.raises(SchemaChangeError):
        staging.stage_increment(table, later.drop("payment_type"))
    count = table.read().count()
    staging.stage_increment(table, later)
    assert table.read().count() > count


def test_versions_give_every_earlier_state(spark, odd, scratch):
    raw = _few_months(Inputs(spark, odd).trip_records())
    landings = [r[0] for r in raw.where("lower(trim(taxi_type)) = 'yellow'").select("landed_at").distinct().orderBy("landed_at").collect()]
    history = versions.TripVersions(spark, scratch)
    middle = landings[len(landings) // 2]
    history.update(raw.where(F.col("landed_at") <= F.lit(middle)))
    once = _rows(history.update(raw))
    history.apply(raw.where(F.col("landed_at") > F.lit(middle)))  # a stop before the mark was stored
    found = history.table.read()
    assert _rows(found) == once
    for at in (landings[0], middle, landings[-1]):
        valid = found.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
        assert _rows(valid.select(staging.STAGING_COLUMNS)) == _rows(staging.stage_trips(raw.where(F.col("landed_at") <= F.lit(at))))


def test_comparison_counts_values_and_keeps_the_differences(spark, scratch):
    prod = spark.createDataFrame([(1, "a", 1, None), (2, "b", 2, 5), (3, "c", 3, 5)], "ID int, name string, n int, old int")
    dev = spark.createDataFrame([(2, 2, "B"), (1, 1, "a"), (4, 4, None)], "id int, n long, Name string")
    report = {r.column_name: tuple(r)[1:] for r in compare_tables(prod, dev, ["id"], f"{scratch}/d").collect()}
    assert report == {"name": (1, 1, 1, 1), "n": (None, None, 1, 1), "old": (None, None, 1, 1)}
    assert {(r.id, r.prod and r.prod.name, r.dev and r.dev.name) for r in spark.read.parquet(f"{scratch}/d").collect()} == {(2, "b", "B"), (3, "c", None), (4, None, None)}
    with pytest.raises(ValueError):
        compare_tables(prod.union(prod), dev, ["id"], f"{scratch}/e")


def test_comparison_finds_repeated_keys_while_it_matches_rows(spark, scratch):
    # repeats have equal values in both tables: only their number gives them away
    prod = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id int, name string")
    with pytest.raises(ValueError):
        compare_tables(prod, prod.union(prod.where("id = 2")), ["id"], f"{scratch}/d")
    assert [(r.id, r.copies) for r in spark.read.parquet(f"{scratch}/d").collect()] == [(2, 2)]


def test_trips_under_way(spark):
    # made-up trips: two overlap, one starts as another ends, one spans two nights, two never run
    times = [
        (T(2024, 1, 1, 10), T(2024, 1, 1, 12)), (T(2024, 1, 1, 11), T(2024, 1, 1, 12)), (T(2024, 1, 1, 12), T(2024, 1, 1, 13)),
        (T(2024, 1, 2, 12), T(2024, 1, 4)), (T(2024, 1, 5, 2), T(2024, 1, 5, 1)), (T(2024, 1, 5), None),
    ]
    staged = spark.createDataFrame(times, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    rows = {str(r.day): (r.peak_trips, str(r.peak_at), round(r.avg_trips * 24, 6)) for r in fleet.peak_trips_under_way(staged).collect()}
    assert rows == {
        "2024-01-01": (2, "2024-01-01 11:00:00", 4), "2024-01-02": (1, "2024-01-02 12:00:00", 12), "2024-01-03": (1, "2024-01-03 00:00:00", 24)
    }
