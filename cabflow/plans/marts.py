"""Gold marts over the enriched trips.

Every aggregate here is a hash aggregate with a partial (map-side) step, so a
hot borough or zone is pre-summed in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions import flag_band, flag_threshold, month_start, net_profit, ratio_to_cents
from cabflow.plans.enrich import over_enriched

ANOMALY_FARE = 200
OUTLIER_FARE = 100
HIGH_VALUE_BAND = (50, 500)


def with_report_month(df: DataFrame) -> DataFrame:
    return df.withColumn("report_month", month_start(F.col("pickup_datetime")))


def business_performance(enriched: DataFrame) -> DataFrame:
    """Per month and pickup borough: trips, fare revenue, tips, revenue per trip.

    Revenue per trip divides by all trips, so trips with a NULL fare count in
    the divisor; it is rounded half away from zero to cents exactly.
    """
    agg = (
        with_report_month(enriched)
        .groupBy("report_month", "pickup_borough")
        .agg(
            F.count("trip_id").alias("total_trips"),
            F.sum("fare_usd").alias("total_revenue"),
            F.sum("tip_amount").alias("total_tips"),
        )
    )
    return agg.select(
        "report_month",
        "pickup_borough",
        "total_trips",
        F.col("total_revenue").cast("decimal(26,2)").alias("total_revenue"),
        "total_tips",
        ratio_to_cents(F.col("total_revenue"), F.col("total_trips")).alias("avg_revenue_per_trip"),
    )


def demand_analysis(enriched: DataFrame) -> DataFrame:
    """Trips per pickup hour, weekday, borough and zone name (ids sharing a name merge)."""
    return enriched.groupBy("pickup_hour", "day_of_week", "pickup_borough", "pickup_zone").agg(
        F.count("trip_id").alias("trip_count")
    )


def anomaly_detection(enriched: DataFrame, limit=ANOMALY_FARE) -> DataFrame:
    """Every enriched trip plus ``is_anomaly``: fare above ``limit`` (NULL is false)."""
    return enriched.withColumn("is_anomaly", flag_threshold(F.col("fare_usd"), limit))


def outlier_detection(enriched: DataFrame, limit=OUTLIER_FARE) -> DataFrame:
    """Every enriched trip plus ``is_outlier``: fare above ``limit`` (NULL is false)."""
    return enriched.withColumn("is_outlier", flag_threshold(F.col("fare_usd"), limit))


def trip_analysis(enriched: DataFrame, band=HIGH_VALUE_BAND, share: float = 0.85) -> DataFrame:
    """Every enriched trip plus ``net_profit`` and ``is_high_value`` (open band)."""
    return enriched.withColumns(
        {
            "net_profit": net_profit(F.col("fare_usd"), share),
            "is_high_value": flag_band(F.col("fare_usd"), band[0], band[1]),
        }
    )


def monthly_performance(enriched: DataFrame, anomalies: DataFrame | None = None) -> DataFrame:
    """Per month and pickup borough: trips, fare revenue and anomalous fares.

    By default the anomaly flag is evaluated in place with the anomaly mart's
    own rule: ``trip_id`` is unique, so this equals joining the anomaly table
    back on ``trip_id`` and saves a shuffle of two trip-sized tables. Pass
    ``anomalies`` (``trip_id, is_anomaly``) to count a stored table's flags.
    """
    df = with_report_month(enriched)
    if anomalies is None:
        df = df.withColumn("is_anomaly", flag_threshold(F.col("fare_usd"), ANOMALY_FARE))
    else:
        df = df.join(anomalies.select("trip_id", "is_anomaly"), "trip_id", "left")
    return df.groupBy("report_month", "pickup_borough").agg(
        F.count("trip_id").alias("total_trips"),
        F.sum("fare_usd").cast("decimal(26,2)").alias("total_revenue"),
        F.count_if(F.col("is_anomaly")).alias("total_anomalies"),
    )


# Reference SQL (DuckDB) for the marts. The per-trip average is rounded on
# integer cents so that no step of it goes through a double.
BUSINESS_PERFORMANCE_BODY = """
SELECT report_month, pickup_borough, total_trips, total_revenue, total_tips,
       CAST(CASE WHEN c IS NULL THEN NULL
                 ELSE sign(c) * ((2 * abs(c) + total_trips) // (2 * total_trips)) END AS DECIMAL(38,0)) / 100
         AS avg_revenue_per_trip
FROM (
  SELECT date_trunc('month', pickup_datetime) AS report_month, pickup_borough,
         CAST(count(trip_id) AS BIGINT) AS total_trips,
         CAST(sum(fare_usd) AS DECIMAL(26,2)) AS total_revenue,
         sum(tip_amount) AS total_tips,
         CAST(sum(fare_usd) * 100 AS HUGEINT) AS c
  FROM enriched GROUP BY 1, 2
) g
"""

BUSINESS_PERFORMANCE_SQL = over_enriched(BUSINESS_PERFORMANCE_BODY)


DEMAND_ANALYSIS_SQL = over_enriched("""
SELECT pickup_hour, day_of_week, pickup_borough, pickup_zone, CAST(count(trip_id) AS BIGINT) AS trip_count
FROM enriched GROUP BY 1, 2, 3, 4
""")

MONTHLY_PERFORMANCE_SQL = over_enriched("""
SELECT date_trunc('month', pickup_datetime) AS report_month, pickup_borough,
       CAST(count(trip_id) AS BIGINT) AS total_trips,
       CAST(sum(fare_usd) AS DECIMAL(26,2)) AS total_revenue,
       CAST(sum(CASE WHEN fare_usd > 200 THEN 1 ELSE 0 END) AS BIGINT) AS total_anomalies
FROM enriched GROUP BY 1, 2
""")

ANOMALY_DETECTION_SQL = over_enriched("""
SELECT *, coalesce(fare_usd > 200, false) AS is_anomaly FROM enriched
""")

OUTLIER_DETECTION_SQL = over_enriched("""
SELECT *, coalesce(fare_usd > 100, false) AS is_outlier FROM enriched
""")

TRIP_ANALYSIS_SQL = over_enriched("""
SELECT *, CAST(fare_usd AS DOUBLE) * 0.85 AS net_profit,
       coalesce(fare_usd > 50 AND fare_usd < 500, false) AS is_high_value
FROM enriched
""")
