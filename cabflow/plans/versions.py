"""Every version of each staged trip, as later landings correct it.

A version is valid from the landing that brought it until one that replaces it, so
the versions valid at a time are the staging table as it was then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.operators.latest import latest_per_key
from cabflow.operators.tables import ParquetTable
from cabflow.plans import staging
from cabflow.sources.trips import process_new_landings

_STORED = [*staging.STAGING_COLUMNS, *staging.VERSION_COLUMNS]


def versions(rows: DataFrame) -> DataFrame:
    """Versions of trips from their staged rows with ``landed_at``, one or more for each landing.

    A row that ranks below the trip's present one makes no version, nor does one
    that changes no staging column.
    """
    best = latest_per_key(rows, ["trip_id", "landed_at"], staging.DEDUP_ORDER)
    so_far = Window.partitionBy("trip_id").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, 0)
    rank = F.struct(*staging.DEDUP_ORDER)
    present = best.withColumn("top", F.max(rank).over(so_far)).where(rank.eqNullSafe(F.col("top")))
    in_order = Window.partitionBy("trip_id").orderBy("landed_at")
    values = F.struct(*staging.STAGING_COLUMNS)
    new = present.withColumn("before", F.lag(values).over(in_order)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(values))
    return new.select(*_STORED, F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_order).alias("valid_to"))


class TripVersions:
    """The stored version history, which takes each landing once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = ParquetTable(
            spark, f"{root}/trip_versions", partition_col="pickup_month", partition_of=staging.pickup_month, hidden=staging.VERSION_COLUMNS
        )
        self.landings = f"{root}/landings"

    def update(self, raw: DataFrame) -> DataFrame:
        """Apply the landings that are new since the last call; returns the history."""
        process_new_landings(self.spark, raw, self.landings, self.apply)
        return self.table.read()

    def apply(self, rows: DataFrame) -> None:
        """Apply landings that follow, or repeat the end of, those in the history.

        Versions since the first of these landings are worked out anew, so
        applying them twice gives the same history.
        """
        new = staging.shape(staging.keyed_rows(rows, ("landed_at",)), (*staging.VERSION_COLUMNS, "landed_at"))
        if not self.table.exists():
            self.table.overwrite(versions(new))
            return
        months = self.table.partitions_of(new)
        first = new.agg(F.min("landed_at").alias("first"))
        before = self.table.read_partitions(months, hidden=True).join(first, F.col("valid_from") < F.col("first"))
        is_open = F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("first"))
        opened = before.where(is_open).select(*_STORED, F.col("valid_from").alias("landed_at"))
        closed = before.where(~is_open).drop("first")
        self.table.replace_partitions(closed.unionByName(versions(opened.unionByName(new))), months)


# Reference SQL (DuckDB): the greatest row of each trip up to each landing that holds it.
TRIP_VERSION_HISTORY_SQL = """
WITH k AS (
  SELECT md5(coalesce(CAST(vendorid AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_')) AS trip_id, *
  FROM trip_records WHERE lower(trim(taxi_type)) = 'yellow'),
landings AS (SELECT DISTINCT trip_id, landed_at AS t FROM k),
s AS (
  SELECT l.t, k.*, row_number() OVER (
           PARTITION BY k.trip_id, l.t
           ORDER BY tpep_pickup_datetime DESC NULLS LAST, tpep_dropoff_datetime DESC NULLS LAST, fare_amount DESC NULLS LAST,
                    tip_amount DESC NULLS LAST, pulocationid DESC NULLS LAST, dolocationid DESC NULLS LAST) AS rn
  FROM landings l JOIN k ON k.trip_id = l.trip_id AND k.landed_at <= l.t),
v AS (
  SELECT t, trip_id,
         CAST(CASE WHEN isnan(fare_amount) THEN NULL ELSE CAST(fare_amount AS VARCHAR) END AS DECIMAL(16,2)) AS fare_usd,
         tip_amount, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, strftime(tpep_pickup_datetime, '%a') AS day_of_week
  FROM s WHERE rn = 1),
c AS (
  SELECT *, row_number() OVER w AS n,
         row(fare_usd, tip_amount, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id) IS NOT DISTINCT FROM
         lag(row(fare_usd, tip_amount, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id)) OVER w AS same
  FROM v WINDOW w AS (PARTITION BY trip_id ORDER BY t))
SELECT trip_id, fare_usd, tip_amount, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, pickup_hour, day_of_week,
       t AS valid_from, lead(t) OVER (PARTITION BY trip_id ORDER BY t) AS valid_to
FROM c WHERE n = 1 OR NOT same
"""
