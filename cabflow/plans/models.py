"""Learned fare and demand models, trained and applied with Spark ML and
window functions on the cluster.

* :func:`fare_anomaly_model` learns the usual fare of a trip from its
  duration, pickup hour and zones (a linear model on one-hot zones), then
  scores each trip by its residual over a robust spread of residuals.
* :func:`fare_prediction_model` trains gradient-boosted trees on distance,
  duration, zones and pickup time on nine tenths of the trips and scores
  every trip, marking the held-out tenth.
* :func:`demand_forecast_by_zone` forecasts next month's pickups per zone
  and hour of day from a least-squares trend over past months.
* :func:`zone_demand_clusters` groups zones by their weekly demand profile
  with k-means (refined until assignments settle).

Training rows are selected by a hash of the trip key, so runs are
repeatable, and nothing is collected to the driver except model
coefficients.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.time import wall_clock
from cabflow.functions import month_start
from cabflow.plans import staging

def _fare_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "__pu": F.coalesce("pickup_location_id", F.lit(0)).cast("double"),
            "__do": F.coalesce("dropoff_location_id", F.lit(0)).cast("double"),
            "__hour": F.coalesce(F.col("pickup_hour"), F.lit(0)).cast("double"),
            "__minutes": F.col("duration_minutes").cast("double"),
            "__label": F.col("fare_usd").cast("double"),
        }
    )


def _trainable(df: DataFrame, longest: int) -> DataFrame:
    """Trips to learn usual fares from: a positive fare and 1 to ``longest`` minutes."""
    return df.where((F.col("__label") > 0) & F.col("duration_minutes").between(1, longest) & F.col("pickup_datetime").isNotNull())


def fare_anomaly_model(enriched: DataFrame, threshold: float = 3.5, longest: int = 300) -> DataFrame:
    """Every enriched trip with its expected fare and an anomaly score.

    ``anomaly_score`` is the residual divided by 1.4826 times the median
    absolute residual of the training trips (a robust standard deviation);
    ``is_fare_anomaly`` marks scores above ``threshold`` in absolute value.
    Trips with no fare or duration get NULL scores and are not flagged. Zones
    are those of the training trips, which take up to ``longest`` minutes; all
    other zones share one slot.
    """
    data = _fare_features(enriched)
    zones = StringIndexer(inputCols=["__pu", "__do"], outputCols=["__pu_i", "__do_i"], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["__pu_i", "__do_i", "__hour"], outputCols=["__pu_v", "__do_v", "__hour_v"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["__minutes", "__pu_v", "__do_v", "__hour_v"], outputCol="__features")
    regression = LinearRegression(featuresCol="__features", labelCol="__label", predictionCol="expected_fare", regParam=0.01, elasticNetParam=0.0, maxIter=50)
    model = Pipeline(stages=[zones, encoder, assembler, regression]).fit(_trainable(data, longest))
    scorable = data.where(F.col("duration_minutes").isNotNull())
    scored = model.transform(scorable).withColumn("residual", F.col("__label") - F.col("expected_fare"))
    mad = (
        model.transform(_trainable(data, longest))
        .select(F.abs(F.col("__label") - F.col("expected_fare")).alias("r"))
        .agg(F.percentile_approx("r", 0.5, 10_000))
        .first()[0]
    )
    scale = F.lit((mad or 0.0) * 1.4826)
    with_scale = scored
    score = F.when(scale > 0, F.col("residual") / scale)
    out = with_scale.select(
        "trip_id",
        "pickup_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "duration_minutes",
        "fare_usd",
        F.col("expected_fare"),
        F.col("residual"),
        score.alias("anomaly_score"),
        F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("is_fare_anomaly"),
    )
    unscored = data.where(F.col("duration_minutes").isNull()).select(
        "trip_id",
        "pickup_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "duration_minutes",
        "fare_usd",
        F.lit(None).cast("double").alias("expected_fare"),
        F.lit(None).cast("double").alias("residual"),
        F.lit(None).cast("double").alias("anomaly_score"),
        F.lit(False).alias("is_fare_anomaly"),
    )
    return out.unionByName(unscored)


def trips_with_distance(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Enriched trips plus the raw trip distance of the row staging kept."""
    keyed = staging.keyed_rows(raw, extra=("trip_distance",))
    kept = staging.dedupe(keyed).select("trip_id", "trip_distance")
    return enriched.join(kept, "trip_id", "left")


def held_out(trip_id: F.Column, tenths: int = 1) -> F.Column:
    """A repeatable split: the trips whose key hashes into the first ``tenths``."""
    return F.pmod(F.xxhash64(trip_id), F.lit(10)) < tenths


def fare_prediction_model(trips: DataFrame, max_iter: int = 20, max_depth: int = 5, longest: int = 300) -> DataFrame:
    """Every trip with a fare and duration, scored by trees trained on nine tenths.

    Features: trip distance, minutes, pickup and dropoff zone ids, pickup
    hour and weekday; the label is the recorded fare. The tenth of trips
    whose key hashes into the held-out slot never reaches training;
    ``held_out`` marks them, so accuracy on unseen trips is read from those
    rows. Trips of more than ``longest`` minutes are scored, not learned from; a
    missing or NaN distance counts as 0. Output adds ``predicted_fare`` and
    ``abs_error``.
    """
    data = _fare_features(trips).withColumns(
        {
            "__distance": F.coalesce(F.nanvl("trip_distance", F.lit(0.0)), F.lit(0.0)),
            "__weekday": F.coalesce(F.dayofweek(F.to_date("pickup_datetime")), F.lit(0)).cast("double"),
        }
    )
    assembler = VectorAssembler(
        inputCols=["__distance", "__minutes", "__pu", "__do", "__hour", "__weekday"], outputCol="__features"
    )
    trees = GBTRegressor(featuresCol="__features", labelCol="__label", predictionCol="predicted_fare", maxIter=max_iter, maxDepth=max_depth, seed=7)
    train = _trainable(data, longest).where(~held_out(F.col("trip_id")))
    model = Pipeline(stages=[assembler, trees]).fit(train)
    scorable = data.where(F.col("__label").isNotNull() & F.col("duration_minutes").isNotNull())
    return model.transform(scorable).select(
        "trip_id",
        "pickup_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "trip_distance",
        "duration_minutes",
        "fare_usd",
        "predicted_fare",
        F.abs(F.col("predicted_fare") - F.col("__label")).alias("abs_error"),
        held_out(F.col("trip_id")).alias("held_out"),
    )


def demand_forecast_by_zone(enriched: DataFrame, last_month: datetime, months: int = 6) -> DataFrame:
    """Next month's pickups per zone and hour of day, from past monthly counts.

    For each (zone, hour) series, a least-squares line through the last
    ``months`` calendar months up to ``last_month`` (missing months count as
    zero) is extended one month ahead and floored at zero.
    """
    rows = enriched.where(F.col("pickup_datetime").isNotNull() & F.col("pickup_location_id").isNotNull())
    monthly = rows.groupBy(
        "pickup_location_id", "pickup_hour", month_start(F.col("pickup_datetime")).alias("month")
    ).agg(F.count(F.lit(1)).alias("trips"))
    recent = monthly.withColumn("last_month", wall_clock(last_month)).where(
        (F.col("month") > F.add_months("last_month", -months)) & (F.col("month") <= F.col("last_month"))
    )
    # x = months before the forecast month: -months .. -1
    x = (F.months_between("month", "last_month").cast("int") - 1).cast("double")
    pts = recent.select("pickup_location_id", "pickup_hour", x.alias("x"), F.col("trips").cast("double").alias("y"), "last_month")
    n = float(months)
    xs = [-(i + 1.0) for i in range(months)]
    sx, sxx = sum(xs), sum(v * v for v in xs)
    fit = pts.groupBy("pickup_location_id", "pickup_hour", "last_month").agg(
        F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy"), F.count(F.lit(1)).alias("months_seen")
    )
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    return fit.select(
        "pickup_location_id",
        "pickup_hour",
        F.add_months("last_month", 1).cast("timestamp_ntz").alias("forecast_month"),
        F.greatest(intercept, F.lit(0.0)).alias("forecast_trips"),
        (F.col("sy") / F.lit(n)).alias("recent_monthly_mean"),
        "months_seen",
    )


def zone_demand_clusters(enriched: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Pickup zones grouped by their weekly demand profile (share per weekday-hour).

    The profile has 168 slots; k-means refines the clusters until their
    centres stay in place. Output: zone id, cluster, trips and
    the zone's distance to its cluster centre.
    """
    rows = enriched.where(F.col("pickup_datetime").isNotNull() & F.col("pickup_location_id").isNotNull())
    slot = (F.dayofweek(F.to_date("pickup_datetime")) - 1) * 24 + F.hour("pickup_datetime")
    counts = rows.groupBy("pickup_location_id", slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("pickup_location_id"))
    shares = counts.select("pickup_location_id", "slot", (F.col("n") / total).alias("share"), total.alias("trips"))
    slots = list(range(168))
    wide = shares.groupBy("pickup_location_id", "trips").pivot("slot", slots).agg(F.first("share")).fillna(0.0)
    names = [str(s) for s in slots]
    features = VectorAssembler(inputCols=names, outputCol="__profile").transform(wide)
    n_zones = features.count()
    kmeans = KMeans(k=max(1, min(k, n_zones)), seed=seed, maxIter=50, featuresCol="__profile", predictionCol="cluster")
    model = kmeans.fit(features)
    while model.summary.numIter >= kmeans.getMaxIter():  # not settled yet
        model = kmeans.setMaxIter(2 * kmeans.getMaxIter()).fit(features)
    centres = model.clusterCenters()
    assigned = model.transform(features)
    arr = vector_to_array(F.col("__profile"))
    centre = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])[F.col("cluster")]
    dist = F.sqrt(F.aggregate(F.zip_with(arr, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v))
    return assigned.select("pickup_location_id", "cluster", "trips", dist.alias("distance_to_centre"))
