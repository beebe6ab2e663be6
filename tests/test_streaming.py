"""Streaming jobs on three made-up landings, against their batch closed forms."""

from __future__ import annotations

import datetime
import os
import pathlib
import time

from pyspark.sql import functions as F

from cabflow.streaming.hourly import HourlyPickupStream, batch_hourly_pickups
from cabflow.plans import zones
from cabflow.streaming.staging import StagingStream
from cabflow.streaming.zones import ZoneHistoryStream
from tests.frames import latest_landing_of_each_trip

T = datetime.datetime
SCHEMA = (
    "source_file string, taxi_type string, landed_at timestamp_ntz, vendorid bigint, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, pulocationid bigint, dolocationid bigint, fare_amount double, tip_amount double"
)


def _landings(spark, root, cut=False):
    # made-up trips in three landings; the third holds a late row, a NULL
    # pickup, a pickup after its landing and a corrected version of a trip
    l1, l2, l3 = T(2024, 2, 3), T(2024, 3, 3), T(2024, 4, 3)
    files = {
        "a": [("f1", "yellow", l1, 1, T(2024, 1, 10, 8, 5), T(2024, 1, 10, 8, 25), 5, 6, 10.0, 1.0),
              ("f1", "yellow", l1, 2, T(2024, 1, 31, 22, 0), T(2024, 1, 31, 22, 30), 5, 7, 12.0, 0.0)],
        "b": [("f2", "yellow", l2, 1, T(2024, 2, 20, 9, 0), T(2024, 2, 20, 9, 10), 6, 5, 8.0, 0.0),
              ("f2", "yellow", l2, 1, T(2024, 1, 28, 7, 0), T(2024, 1, 28, 7, 10), 6, 5, 9.0, 0.0)],
        "c": [("f3", "yellow", l3, 1, T(2024, 2, 1, 7, 0), T(2024, 2, 1, 7, 9), 6, 5, 7.0, 0.0),
              ("f3", "yellow", l3, 1, None, None, 6, 5, 7.0, 0.0),
              ("f3", "yellow", l3, 1, T(2024, 5, 1, 7, 0), T(2024, 5, 1, 7, 9), 6, 5, 7.0, 0.0),
              ("f3", "yellow", l3, 1, T(2024, 1, 10, 8, 5), T(2024, 1, 10, 8, 30), 5, 6, 11.0, 2.0),
              ("f3", "green", l3, 1, T(2024, 3, 1, 7, 0), T(2024, 3, 1, 7, 9), 6, 5, 7.0, 0.0)],
    }
    if cut:  # every landing comes in several files
        files = {f"{name}{i}": [row] for name, rows in files.items() for i, row in enumerate(rows)}
    base = time.time() - 100
    for i, (name, rows) in enumerate(files.items()):
        path = f"{root}/landing/{name}"
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        local = path[len("file:"):] if path.startswith("file:") else path
        for f in os.listdir(local):
            if f.endswith(".parquet"):
                os.utime(os.path.join(local, f), (base + i, base + i))
    all_rows = [r for rows in files.values() for r in rows]
    return spark.createDataFrame(all_rows, SCHEMA), f"{root}/landing/*/*.parquet"


def _rows(df):
    return sorted(tuple((x is None, str(x)) for x in r) for r in df.collect())


def test_hourly_stream_matches_closed_form(spark, scratch):
    raw, glob = _landings(spark, scratch)
    schema = raw.schema
    job = HourlyPickupStream(spark, f"{scratch}/state", delay=datetime.timedelta(days=7))
    job.run(glob, f"{scratch}/ck", schema, max_files_per_trigger=1)
    counts, quarantined = batch_hourly_pickups(raw, datetime.timedelta(days=7))
    assert _rows(job.windows()) == _rows(counts.select(*job.windows().columns))
    assert _rows(job.quarantined()) == _rows(quarantined)
    reasons = {(r.reason, r.watermark) for r in job.quarantined().collect()}
    # the watermark before the second landing is 2024-01-31 22:00 minus 7 days;
    # before the third it is 2024-02-20 09:00 minus 7 days
    assert reasons == {
        ("null_pickup", T(2024, 2, 13, 9, 0)),
        ("pickup_after_landing", T(2024, 2, 13, 9, 0)),
        ("late", T(2024, 2, 13, 9, 0)),
    }


def test_staging_stream_keeps_the_latest_landing(spark, scratch):
    raw, glob = _landings(spark, scratch)
    job = StagingStream(spark, f"{scratch}/tables", raw_schema=raw.schema)
    job.run(glob, f"{scratch}/ck", raw.schema, max_files_per_trigger=1)
    assert _rows(job.result()) == _rows(latest_landing_of_each_trip(raw))
    corrected = job.result().where(F.col("pickup_datetime") == F.lit(T(2024, 1, 10, 8, 5)))
    assert [float(r.fare_usd) for r in corrected.collect()] == [11.0]


def test_a_late_trip_leaves_the_stored_trips_of_its_month_unwritten(spark, scratch):
    raw, _ = _landings(spark, scratch)
    job = StagingStream(spark, f"{scratch}/tables")
    folder = pathlib.Path(f"{scratch}/tables".removeprefix("file:"))
    job.apply(raw.where(F.col("source_file") == "f1"), 0)
    stored = {f for f in folder.rglob("*.parquet")}
    job.apply(raw.where(F.col("source_file") == "f2"), 1)  # holds a trip of the first file's month
    assert stored and all(f.exists() for f in stored)
    assert _rows(job.result()) == _rows(latest_landing_of_each_trip(raw.where(F.col("source_file") != "f3")))


def test_results_do_not_depend_on_files_or_micro_batches(spark, scratch):
    history = spark.createDataFrame(
        [(5, "West", "Dock", None), (6, "East", "Park", None)], "locationid bigint, borough string, zone string, valid_to timestamp_ntz"
    )
    raw, _ = _landings(spark, f"{scratch}/whole")
    counts, quarantined = batch_hourly_pickups(raw, datetime.timedelta(days=7))
    performance = None
    for files in (2, 5):
        root = f"{scratch}/{files}"
        _, glob = _landings(spark, root, cut=True)
        staged = StagingStream(spark, f"{root}/tables", zone_history=history)
        staged.run(glob, f"{root}/staged", raw.schema, files)
        assert _rows(staged.result()) == _rows(latest_landing_of_each_trip(raw))
        performance = performance or _rows(staged.mart_result())
        assert _rows(staged.mart_result()) == performance
        hourly = HourlyPickupStream(spark, f"{root}/state")
        hourly.run(glob, f"{root}/hourly", raw.schema, files)
        assert _rows(hourly.windows()) == _rows(counts)
        assert _rows(hourly.quarantined()) == _rows(quarantined)
    moved = StagingStream(spark, f"{root}/tables", zone_history=history.withColumn("borough", F.lit("North")))
    moved.run(glob, f"{root}/staged", raw.schema)  # no new file, but every month gets its new borough
    assert {r.pickup_borough for r in moved.mart_result().collect()} == {"North"}


def test_zone_stream_applies_every_waiting_revision(spark, scratch):
    first, second, third = T(2024, 1, 1), T(2024, 2, 1), T(2024, 3, 1)
    rows = [
        [(first, 1, "A", "Old", "x"), (first, 1, "A", "Old", "x"), (first, 2, None, "Bay", "x")],
        [(second, 1, "A", "Short-lived", "y")],
        [(third, 1, "A", "Old", "y"), (third, 2, None, "Bay", "z"), (third, 3, "B", "Hill", "x")],
    ]
    schema = "revised_at timestamp_ntz, locationid bigint, borough string, zone string, service_zone string"
    revisions = spark.createDataFrame([r for run in rows for r in run], schema)
    expected = _rows(zones.snapshot_zone_history(revisions))
    assert len(expected) == 5
    for files in (1, 3):
        stream = ZoneHistoryStream(spark, f"{scratch}/{files}/history")
        for i, run in enumerate(rows):
            spark.createDataFrame(run, schema).coalesce(1).write.parquet(f"{scratch}/{files}/landing/{i}")
            if files == 1:
                stream.run(f"{scratch}/{files}/landing/*/*.parquet", f"{scratch}/{files}/ck", revisions.schema, files)
        stream.run(f"{scratch}/{files}/landing/*/*.parquet", f"{scratch}/{files}/ck", revisions.schema, files)
        assert _rows(stream.result()) == expected
        stream.apply(revisions.where("locationid = 1"), 99)  # delivered a second time
        assert _rows(stream.result()) == expected


def _refuse(*_, **__):
    raise AssertionError("a landing may be larger than memory")


def test_hourly_batches_are_not_held_in_memory(spark, scratch, monkeypatch):
    raw, _ = _landings(spark, scratch)
    monkeypatch.setattr(type(raw), "cache", _refuse)
    job = HourlyPickupStream(spark, f"{scratch}/state")
    for number, month in enumerate((2, 3, 4)):
        job.apply(raw.where(F.month("landed_at") == month), number)
    counts, quarantined = batch_hourly_pickups(raw, datetime.timedelta(days=7))
    assert _rows(job.windows()) == _rows(counts.select(*job.windows().columns))
    assert _rows(job.quarantined()) == _rows(quarantined)


def test_staged_batches_are_not_held_in_memory(spark, scratch, monkeypatch):
    raw, _ = _landings(spark, scratch)
    monkeypatch.setattr(type(raw), "persist", _refuse)
    job = StagingStream(spark, f"{scratch}/tables")
    for number, month in enumerate((4, 2, 3)):  # a later landing comes first and its trips stay
        job.apply(raw.where(F.month("landed_at") == month), number)
    assert _rows(job.result()) == _rows(latest_landing_of_each_trip(raw))
