"""Bronze layout, layers (clone, catalog, views) and the whole build."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from cabflow.plans import build as build_mod
from cabflow.plans.build import GOLD_MARTS, Build
from cabflow.plans.layers import Layers, clone_layer, refresh_environment, table_catalog
from cabflow.plans.views import MODEL_SQL, publish_model
from cabflow.sources import bronze
from cabflow.sources.inputs import Inputs


def _multiset(df):
    return sorted(tuple((x is None, str(x)) for x in r) for r in df.collect())


def test_bronze_round_trip_and_rerun(spark, odd, scratch):
    raw = Inputs(spark, odd).trip_records()
    path = f"{scratch}/bronze/trip_records"
    for _ in range(2):
        bronze.write_bronze(raw, path, f"{scratch}/quarantine")
        back = spark.read.parquet(path)
        written = bronze.with_file_partitions(raw).where(F.col("type").isNotNull())
        assert back.count() == written.count()
    assert _multiset(back.select(*raw.columns)) == _multiset(written.select(*raw.columns))
    layers = Layers(spark, scratch, env="prod", prefix="tb_")
    layers.create(["bronze"])
    layers.register_external("bronze", "trip_records", path, partitioned=True)
    assert layers.read("bronze", "trip_records").count() == written.count()


def _two_envs(spark, scratch, prefix):
    prod = Layers(spark, scratch, env="prod", prefix=prefix)
    dev = Layers(spark, scratch, env="dev", prefix=prefix)
    prod.create(["bronze"])
    return prod, dev


def test_clone_is_independent_and_drops_extra_tables(spark, sf001, scratch):
    prod, dev = _two_envs(spark, scratch, "tc_")
    prod.save("bronze", "zones", Inputs(spark, sf001).zone_lookup())
    prod.register_external("bronze", "trips", f"{sf001}/trip_records.parquet")
    dev.create(["bronze"])
    dev.save("bronze", "stale", spark.range(3).toDF("x"))
    report = {r.table_name: (r.source_rows, r.copied_rows) for r in clone_layer(spark, prod.database("bronze"), dev.database("bronze"), dev.location("bronze")).collect()}
    assert set(report) == {"zones", "trips"} and all(a == b for a, b in report.values())
    assert "stale" not in {t.name for t in spark.catalog.listTables(dev.database("bronze"))}
    dev.save("bronze", "zones", spark.range(1).toDF("x"))
    assert prod.read("bronze", "zones").count() == Inputs(spark, sf001).zone_lookup().count()


def test_catalog_report(spark, sf001, scratch):
    prod, _ = _two_envs(spark, scratch, "tk_")
    prod.save("bronze", "zones", Inputs(spark, sf001).zone_lookup())
    rows = {r.column_name: r for r in table_catalog(spark, prod.database("bronze")).collect()}
    assert rows["locationid"].data_type == "bigint" and rows["locationid"].position == 1
    assert rows["zone"].row_count == Inputs(spark, sf001).zone_lookup().count()


def test_second_build_equals_one_of_everything_at_once(spark, sf001, scratch):
    from cabflow.plans import enrich, marts, staging, zones

    inputs = Inputs(spark, sf001)
    few_months = "tpep_pickup_datetime IS NULL OR month(tpep_pickup_datetime) = 1"
    raw, revisions = inputs.trip_records().where(few_months), inputs.zone_revisions()
    layers = Layers(spark, scratch, env="prod", prefix="tv_")
    early = raw.where("landed_at < timestamp_ntz'2024-02-01 00:00:00'")
    first = {r.step: r for r in Build(layers).run(early, revisions.where("revised_at < timestamp_ntz'2024-02-01 00:00:00'")).collect()}
    assert all(r.status == "pass" for r in first.values()) and len(first) == 13
    view = publish_model(Build(layers), "business_performance")
    assert spark.table(view).agg(F.sum("total_trips")).first()[0] == first["enrich_trips"].rows
    for _ in range(2):  # the last call finds nothing new
        report = {r.step: r for r in Build(layers).run(raw, revisions).collect()}
        assert all(r.status == "pass" for r in report.values())
        staged = staging.stage_trips(raw)
        history = zones.snapshot_zone_history(revisions)
        enriched = enrich.enrich_trips(staged, history)
        assert _multiset(layers.read("silver", "stage_trips").drop("pickup_month")) == _multiset(staged)
        assert _multiset(layers.read("snapshots", "snapshot_zone_history")) == _multiset(history)
        assert _multiset(layers.read("silver", "enrich_trips").drop("pickup_month")) == _multiset(enriched)
        figures = ["report_month", "pickup_borough", "total_trips", "total_revenue"]
        expected = _multiset(marts.business_performance(enriched).select(figures))
        assert _multiset(layers.read("gold", "business_performance").select(figures)) == expected
        # published once, before the months of the second build were there
        assert _multiset(spark.table(view).select(figures)) == expected


def test_restated_months_of_a_late_correction(spark, scratch):
    from datetime import datetime as T

    from cabflow.plans.restatement import restated_months

    schema = (
        "taxi_type string, landed_at timestamp_ntz, vendorid bigint, tpep_pickup_datetime timestamp_ntz, "
        "tpep_dropoff_datetime timestamp_ntz, pulocationid bigint, dolocationid bigint, fare_amount double, tip_amount double"
    )
    l1, l2 = T(2024, 3, 1), T(2024, 4, 1)
    jan, feb, far = T(2024, 1, 5, 8), T(2024, 2, 5, 8), T(2038, 1, 1)
    # made-up trips; the second landing corrects one, adds late ones and repeats another
    old = [("yellow", l1, 1, jan, T(2024, 1, 5, 9), 1, 1, 10.0, 0.0), ("yellow", l1, 1, feb, None, 2, 1, 5.0, 0.0), ("yellow", l1, 2, far, None, 1, 1, 7.0, 0.0)]
    new = [
        ("yellow", l2, 1, jan, T(2024, 1, 5, 10), 1, 1, 12.0, 0.0),
        ("yellow", l2, 1, feb, None, 2, 1, 5.0, 0.0),
        ("yellow", l2, 1, None, None, 1, 1, 3.0, 0.0),
        ("yellow", l2, 3, jan, None, 9, 1, None, 0.0),
    ]
    revisions = spark.createDataFrame(
        [(l1, 1, "West", "Dock", "x"), (l1, 2, "East", "Park", "x")], "revised_at timestamp_ntz, locationid bigint, borough string, zone string, service_zone string"
    )
    build = Build(Layers(spark, scratch, env="prod", prefix="tr_"))
    build.snapshot(revisions)
    build.refresh(spark.createDataFrame(old, schema))
    rows = restated_months(build, spark.createDataFrame(old + new, schema)).collect()
    month = T(2024, 1, 1)
    assert {tuple(map(str, r)) for r in rows} == {
        (str(month), "West", "1", "1", "10.00", "12.00"),
        (str(month), "Unknown", "None", "1", "None", "None"),
        ("None", "West", "None", "1", "None", "3.00"),
    }
    assert restated_months(build, spark.createDataFrame(old + new, schema)).count() == 0


def test_every_model_view_equals_its_mart(spark, sf001, scratch):
    from cabflow.plans import enrich, marts, staging, zones

    inputs = Inputs(spark, sf001)
    history = zones.snapshot_zone_history(inputs.zone_revisions())
    enriched = enrich.enrich_trips(staging.stage_trips(inputs.trip_records()), history)
    path = f"{scratch}/enriched"
    enriched.write.parquet(path)
    trips = spark.read.parquet(path)
    for model, sql in MODEL_SQL.items():
        view = spark.sql(sql.format(enriched=f"parquet.`{path}`"))
        mart = marts.monthly_performance(trips) if model == "monthly_performance" else GOLD_MARTS[model](trips)
        assert view.dtypes == mart.dtypes
        columns = [F.round(c, 6) if c == "total_tips" else F.col(c) for c in mart.columns]
        assert _multiset(view.select(columns)) == _multiset(mart.select(columns))


def test_refreshed_environment_is_prod_and_independent(spark, scratch):
    prod, dev = _two_envs(spark, scratch, "te_")
    prod.create()
    dev.create()
    path = f"{scratch}/files"
    spark.range(6).selectExpr("id", "id % 2 AS part").write.partitionBy("part").parquet(path)
    prod.register_external("bronze", "landed", path, partitioned=True)
    prod.save("silver", "trips", spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id int, name string"), ["name"])
    prod.publish_view("gold", "names", f"SELECT name, count(*) AS n FROM {prod.table_name('silver', 'trips')} GROUP BY name")
    dev.save("gold", "experiment", spark.range(2).toDF("x"))
    for _ in range(2):
        report = {tuple(r) for r in refresh_environment(prod, dev).collect()}
        assert report == {("bronze", "landed", "external", 6, 6), ("silver", "trips", "table", 3, 3), ("gold", "names", "view", 2, 2)}
    dev.save("silver", "trips", spark.createDataFrame([(7, "z")], "id int, name string"))
    assert [tuple(r) for r in dev.read("gold", "names").collect()] == [("z", 1)]
    assert prod.read("gold", "names").count() == 2 and prod.read("silver", "trips").count() == 3


def test_failed_test_skips_dependents(spark, sf001, scratch, monkeypatch):
    inputs = Inputs(spark, sf001)
    layers = Layers(spark, scratch, env="prod", prefix="tf_")
    real = Build.test_failures

    def failing(self, step):
        return 3 if step == "unique_stage_trips_trip_id" else real(self, step)

    monkeypatch.setattr(Build, "test_failures", failing)
    report = {r.step: r.status for r in Build(layers).run(inputs.trip_records(), inputs.zone_revisions()).collect()}
    assert report["unique_stage_trips_trip_id"] == "fail"
    assert report["snapshot_zone_history"] == "pass" and report["stage_trips"] == "pass"
    for step in ("enrich_trips", "anomaly_detection", "business_performance", "monthly_performance", "demand_analysis"):
        assert report[step] == "skipped"
    assert report["not_null_business_performance_pickup_borough"] == "skipped"


pytestmark = pytest.mark.filterwarnings("ignore")


def test_read_one_type_from_flat_and_typed_layouts(spark, scratch):
    from cabflow.sources.trips import KEY_ALIASES, extract_typed

    flat = f"{scratch}/flat/year=2020/month=01"
    spark.createDataFrame([(1, 5.0)], "VendorID int, fare_amount double").coalesce(1).write.parquet(f"{flat}/y")
    spark.createDataFrame([(2, 7.0)], "VendorID bigint, fare_amount double").coalesce(1).write.parquet(f"{flat}/g")
    # give the files their landed names
    local = flat[len("file:") :] if flat.startswith("file:") else flat
    for sub, name in (("y", "yellow_tripdata_2020-01.parquet"), ("g", "green_tripdata_2020-01.parquet")):
        part = glob.glob(os.path.join(local, sub, "part-*.parquet"))[0]
        os.rename(part, os.path.join(local, name))
    yellow = bronze.read_landed_type(spark, f"{scratch}/flat", "yellow")
    assert [tuple(r)[:2] for r in yellow.select("VendorID", "fare_amount").collect()] == [(1, 5.0)]
    old = spark.createDataFrame([(1, 2.5)], "vendor_name bigint, Fare_Amt double")
    typed = extract_typed(old, aliases=KEY_ALIASES).first()
    assert typed.vendor_id == 1 and typed.fare_amount == 2.5 and typed.tip_amount is None


def test_read_one_type_from_the_typed_layout(spark, odd, scratch):
    raw = Inputs(spark, odd).trip_records()
    path = f"{scratch}/typed"
    bronze.write_bronze(raw, path, f"{scratch}/q")
    yellow = bronze.read_landed_type(spark, path, "yellow")
    expected = bronze.with_file_partitions(raw).where(F.col("type") == "yellow")
    assert yellow.count() == expected.count()
    assert "type" not in yellow.columns


def test_snapshot_from_seed_files(spark, scratch):
    import datetime

    from cabflow.sources.seeds import read_csv_seed

    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    os.makedirs(local, exist_ok=True)
    first, second = os.path.join(local, "z1.csv"), os.path.join(local, "z2.csv")
    with open(first, "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n1,"A","North","Core"\n2,"N/A","N/A","N/A"\n')
    with open(second, "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n1,"A","North Side","Core"\n2,"N/A","N/A","Outer"\n')
    b = Build(Layers(spark, scratch, env="prod", prefix="ts_"))
    t1, t2 = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 2, 1)
    assert b.snapshot_seed(read_csv_seed(spark, first), t1) == 2
    assert b.snapshot_seed(read_csv_seed(spark, second), t2) == 3
    assert b.snapshot_seed(read_csv_seed(spark, second), t2) == 3
    current = {r.locationid: (r.zone, r.service_zone) for r in b.history.read().where("valid_to is null").collect()}
    assert current == {1: ("North Side", "Core"), 2: ("N/A", "N/A")}


def test_environment_layers_route_and_hold_tables(spark, sf001):
    from cabflow import jobs

    rows = {(r.env, r.layer): r for r in jobs.manage_environment_layers(spark, sf001).collect()}
    assert set(rows) == {(e, layer) for e in ("prod", "dev") for layer in ("bronze", "silver", "gold", "snapshots")}
    assert {rows[("prod", "bronze")].reads_from, rows[("dev", "bronze")].reads_from} == {"prod", "dev"}
    assert rows[("prod", "bronze")].tables == "trip_records,zone_lookup" == rows[("dev", "bronze")].tables
    assert rows[("dev", "snapshots")].table_count == 0
    assert rows[("dev", "gold")].database.endswith("dev_gold") and rows[("dev", "gold")].location.endswith("dev/gold")


def test_only_bare_file_names_give_partitions(spark):
    from cabflow.sources.bronze import with_file_partitions

    names = ["yellow_tripdata_2024-01.parquet", "inbox/yellow_tripdata_2024-01.parquet", None]
    out = with_file_partitions(spark.createDataFrame([(n,) for n in names], "source_file string")).collect()
    assert [(r.type, r.year, r.month) for r in out] == [("yellow", 2024, 1), (None, None, None), (None, None, None)]
