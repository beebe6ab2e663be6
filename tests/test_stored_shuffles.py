"""Stored trips are shuffled once on their way to a table, not again to write it."""

from __future__ import annotations

from datetime import datetime as T

import pytest

from cabflow.operators.tables import ParquetTable
from cabflow.plans import staging
from cabflow.plans.build import Build
from cabflow.plans.layers import Layers

SCHEMA = (
    "taxi_type string, landed_at timestamp_ntz, vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "pulocationid bigint, dolocationid bigint, fare_amount double, tip_amount double, trip_distance double"
)


@pytest.fixture
def raw(spark):
    # made-up trips: one has two versions, two rows lack a pickup
    jan, feb, landed = T(2024, 1, 5, 8), T(2024, 2, 5, 8), T(2024, 3, 1)
    rows = [(1, jan, 10.0, 1.5), (1, jan, 12.0, 2.5), (2, feb, 8.0, None), (1, None, 5.0, 3.0), (1, None, 6.0, 4.0)]
    return spark.createDataFrame([("yellow", landed, v, p, p, 5, 6, fare, 0.0, d) for v, p, fare, d in rows], SCHEMA)


def _no_second_shuffle(monkeypatch):
    def unshuffled(table, rows):
        assert table.partition_col is None, "the rows are shuffled again to write them"
        return rows

    monkeypatch.setattr(ParquetTable, "_clustered", unshuffled)


def test_added_columns_take_one_shuffle(spark, scratch, raw, monkeypatch):
    _no_second_shuffle(monkeypatch)
    table = staging.staging_table(spark, f"{scratch}/stage_trips")
    staging.load_table(table, raw)
    assert sorted(map(str, table.read().collect())) == sorted(map(str, staging.stage_trips(raw).collect()))
    staging.add_columns(table, raw, ["trip_distance"])
    assert table.read().columns == [*staging.STAGING_COLUMNS, "trip_distance"]
    assert {(float(r.fare_usd), r.trip_distance) for r in table.read().collect()} == {(12.0, 2.5), (8.0, None), (6.0, 4.0)}


def test_new_labels_reach_all_trips_without_a_shuffle(spark, scratch, raw, monkeypatch):
    _no_second_shuffle(monkeypatch)
    build = Build(Layers(spark, scratch, env="prod", prefix="ns_"))
    schema = "revised_at timestamp_ntz, locationid bigint, borough string, zone string, service_zone string"
    for when, borough in ((T(2024, 1, 1), "East"), (T(2024, 2, 1), "West")):
        build.snapshot(spark.createDataFrame([(when, 5, borough, "Dock", "x")], schema))
        build.stage(raw)
        assert build.enrich() == 3
        assert {r.pickup_borough for r in build.enriched.read().collect()} == {borough}
