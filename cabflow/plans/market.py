"""Trips of all taxi types in one table, and each type's share of the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions import month_start
from cabflow.operators.joins import lookup_left
from cabflow.plans.enrich import ENRICHED_CTE_BODY, UNKNOWN
from cabflow.plans.sqltext import compose
from cabflow.plans.staging import STAGED_TRIPS_SQL, stage_trips
from cabflow.plans.zones import ZONE_HISTORY_SQL, current_zones
from cabflow.sources.ingest import TAXI_TYPES


def all_trips(raw: DataFrame) -> DataFrame:
    """``taxi_type``, ``pickup_datetime`` and ``pickup_location_id`` of every trip.

    Yellow trips are the staged ones. The other types have no reliable key:
    rows that are equal in all columns are one trip.
    """
    columns = ["taxi_type", "pickup_datetime", "pickup_location_id"]
    kind = F.lower(F.trim("taxi_type"))
    others = raw.where(kind.isin([t for t in TAXI_TYPES if t != "yellow"])).distinct()
    return (
        stage_trips(raw)
        .select(F.lit("yellow").alias("taxi_type"), "pickup_datetime", "pickup_location_id")
        .unionByName(others.select(kind.alias("taxi_type"), "pickup_datetime", F.col("pulocationid").alias("pickup_location_id")).select(columns))
    )


def market_share(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Each taxi type's trips and share of all trips, per month and pickup borough."""
    current = current_zones(history).select("locationid", "borough")
    placed = lookup_left(trips, current, "pickup_location_id", "locationid", {"pickup_borough": "borough"}, default=UNKNOWN)
    counted = placed.groupBy(month_start(F.col("pickup_datetime")).alias("report_month"), "pickup_borough", "taxi_type").agg(F.count(F.lit(1)).alias("trips"))
    return counted.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("report_month", "pickup_borough")))


# Reference SQL (DuckDB).
TAXI_TYPE_MARKET_SHARE_SQL = compose(
    [("staged", STAGED_TRIPS_SQL), ("zone_history", ZONE_HISTORY_SQL), ("enriched", ENRICHED_CTE_BODY)],
    """
SELECT report_month, pickup_borough, taxi_type, CAST(count(*) AS BIGINT) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY report_month, pickup_borough) AS share
FROM (
  SELECT 'yellow' AS taxi_type, date_trunc('month', pickup_datetime) AS report_month, pickup_borough FROM enriched
  UNION ALL
  SELECT lower(trim(taxi_type)), date_trunc('month', pickup_datetime), coalesce(z.borough, 'Unknown')
  FROM (SELECT DISTINCT * FROM trip_records WHERE lower(trim(taxi_type)) IN ('green', 'fhv', 'fhvhv')) o
  LEFT JOIN (SELECT locationid, borough FROM zone_history WHERE valid_to IS NULL) z ON z.locationid = o.pulocationid
) t GROUP BY 1, 2, 3
""",
)
