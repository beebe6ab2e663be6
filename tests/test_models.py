"""Learned models: held-out accuracy, brute-force forecasts, separable clusters."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from cabflow import jobs
from cabflow.plans import models

T = datetime.datetime
ENRICHED = (
    "trip_id string, fare_usd decimal(16,2), tip_amount double, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "pickup_location_id bigint, dropoff_location_id bigint, pickup_hour int, day_of_week string, pickup_borough string, "
    "pickup_zone string, duration_minutes bigint"
)


def _trip(i, fare, minutes, pu=1, do=2, when=T(2024, 1, 1, 8)):
    return (f"t{i}", Decimal(str(fare)) if fare is not None else None, 0.0, when, when, pu, do, when.hour, "Mon", "B", "Z", minutes)


def test_fare_anomaly_flags_a_fare_far_from_the_usual(spark):
    rng = random.Random(1)
    # made-up trips: fares follow minutes closely, one fare is ten times too high
    rows = [_trip(i, round(3 + 1.0 * m + rng.uniform(-0.5, 0.5), 2), m) for i, m in enumerate(rng.randint(2, 60) for _ in range(400))]
    rows.append(_trip(999, 300.0, 30))
    rows.append(_trip(1000, None, None))
    out = {r.trip_id: r for r in models.fare_anomaly_model(spark.createDataFrame(rows, ENRICHED)).collect()}
    assert len(out) == 402
    assert out["t999"].is_fare_anomaly and out["t999"].anomaly_score > 10
    assert out["t1000"].anomaly_score is None and not out["t1000"].is_fare_anomaly
    assert sum(1 for r in out.values() if r.is_fare_anomaly) <= 5


def test_fare_prediction_learns_distance_on_held_out_trips(spark):
    rng = random.Random(3)
    # made-up trips whose fare follows distance; the sample tables' fares do not
    rows = []
    for i in range(3000):
        dist = rng.uniform(0.2, 12.0)
        minutes = int(dist * 4) + 1
        rows.append(_trip(i, round(3.0 + 2.5 * dist + rng.uniform(-1, 1), 2), minutes) + (dist,))
    trips = spark.createDataFrame(rows, ENRICHED + ", trip_distance double")
    scored = models.fare_prediction_model(trips)
    assert scored.count() == trips.count()
    scored = scored.where("held_out")
    assert scored.count() == trips.where(models.held_out(F.col("trip_id"))).count() > 0
    mean = float(trips.where(~models.held_out(F.col("trip_id"))).agg(F.avg("fare_usd")).first()[0])
    r = scored.agg(F.avg("abs_error").alias("model"), F.avg(F.abs(F.col("fare_usd") - F.lit(mean))).alias("base")).first()
    assert r.model < 0.2 * r.base


def test_fare_prediction_scores_every_trip(spark, sf001):
    scored = jobs.fare_prediction_model(spark, sf001)
    trips = jobs.enrich_trips(spark, sf001)
    expected = trips.where(F.col("fare_usd").isNotNull() & F.col("duration_minutes").isNotNull()).count()
    assert scored.count() == expected
    assert scored.where(F.col("predicted_fare").isNull() | F.isnan("predicted_fare")).count() == 0


def test_forecast_matches_least_squares(spark):
    counts = {T(2024, m, 1): c for m, c in zip(range(1, 7), [10, 12, 15, 15, 18, 21])}
    rows = []
    i = 0
    for month, c in counts.items():
        for _ in range(c):
            rows.append(_trip(i, 10.0, 5, pu=7, when=month.replace(hour=9)))
            i += 1
    rows.append(_trip(i, 10.0, 5, pu=7, when=T(2038, 1, 1, 9)))  # after the history's end
    out = models.demand_forecast_by_zone(spark.createDataFrame(rows, ENRICHED), T(2024, 6, 1), months=6).collect()
    assert len(out) == 1 and out[0].forecast_month == T(2024, 7, 1)
    xs = np.arange(-6, 0, dtype=float)
    slope, intercept = np.polyfit(xs, np.array(list(counts.values()), dtype=float), 1)
    assert abs(out[0].forecast_trips - intercept) < 1e-9


def test_clusters_separate_morning_and_evening_zones(spark):
    rows = []
    i = 0
    for zone in range(1, 9):
        hour = 8 if zone <= 4 else 20
        for day in range(1, 15):
            rows.append(_trip(i, 10.0, 5, pu=zone, when=T(2024, 1, day, hour)))
            i += 1
    out = {r.pickup_location_id: r.cluster for r in models.zone_demand_clusters(spark.createDataFrame(rows, ENRICHED), k=2).collect()}
    assert len({out[z] for z in range(1, 5)}) == 1 and len({out[z] for z in range(5, 9)}) == 1
    assert out[1] != out[5]


def test_models_score_trips_of_any_zone_id_and_without_a_distance(spark):
    # made-up trips: zones numbered past 299 differ in price, some distances are missing
    rows = [_trip(i, (10.0 if i % 2 else 50.0) + i % 3, 10, pu=1001 if i % 2 else 2002) for i in range(300)]
    usual = {r.trip_id: r.expected_fare for r in models.fare_anomaly_model(spark.createDataFrame(rows, ENRICHED)).collect()}
    assert len(usual) == 300 and usual["t1"] < 20 < 40 < usual["t2"]
    far = [r + ((float("nan"), None, 2.0)[i % 3],) for i, r in enumerate(rows)]
    scored = models.fare_prediction_model(spark.createDataFrame(far, ENRICHED + ", trip_distance double"), max_iter=2)
    assert scored.where("predicted_fare IS NOT NULL").count() == 300


def test_fare_model_reads_stored_trips(spark, sf001, monkeypatch):
    monkeypatch.setattr(models, "fare_prediction_model", lambda trips: trips)
    trips = jobs.fare_prediction_model(spark, sf001)
    assert "trip_distance" in trips.columns
    assert "Join" not in trips._jdf.queryExecution().optimizedPlan().toString()  # else each pass of the training repeats it
