"""Streaming staging: upsert the trips of landed files by trip key.

Of a trip's versions the one that landed last counts, ties within a landing as in
batch staging. Each micro-batch adds its version of each of its trips to the stored
ones, and reading the table picks the version that counts. So an upsert writes the
batch's trips only: a few late pickups in many months don't rewrite those months. The
result depends neither on how many files a landing has nor on how files share
micro-batches, and versions that a replayed batch adds again change nothing.
There is no high-water filter: every key of every arrival lands.

Optionally the monthly borough mart is kept current: after each upsert, the mart
rows of the months the batch touched are recomputed from the staging table.
Because the key holds the pickup time, a replaced trip version always lies
in the same month as its replacement, so those months are all that can
change. Recomputing (rather than adding deltas) makes a replayed batch
harmless: the mart never counts a trip twice. When a zone was renamed or moved
since the last run, all months are recomputed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabflow.operators.joins import stored
from cabflow.operators.tables import ParquetTable, same_rows
from cabflow.plans import enrich, marts, staging
from cabflow.plans.changes import in_months
from cabflow.plans.enrich import ENRICHED_CTE_BODY
from cabflow.plans.marts import BUSINESS_PERFORMANCE_BODY
from cabflow.plans.sqltext import compose
from cabflow.plans.zones import ZONE_HISTORY_SQL, current_zones
from cabflow.sources.files import SharedFolder
from cabflow.streaming.arrivals import check_batch_files, run_to_end, trip_file_stream

VERSION_ORDER = ["landed_at", *staging.DEDUP_ORDER]


class StagingStream:
    """The staging table fed by a stream, and optionally the revenue mart."""

    def __init__(self, spark: SparkSession, root: str, zone_history: DataFrame | None = None, raw_schema: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = f"{self.root}/trip_versions"
        self.mart = ParquetTable(spark, f"{self.root}/business_performance")
        self.labels = ParquetTable(spark, f"{self.root}/zone_labels")
        # the zone history is a dimension: write it once instead of
        # recomputing it in every micro-batch
        self.zone_history = None if zone_history is None else stored(zone_history)
        self.raw_schema = raw_schema

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch; refresh the mart months it touched."""
        if self.raw_schema is not None:
            check_batch_files(self.spark, batch, self.raw_schema)
        typed = staging.typed_rows(batch, ("landed_at",))
        staging.latest_typed(typed, VERSION_ORDER).write.mode("append").option("compression", "zstd").parquet(self.versions)
        if self.zone_history is not None:
            months = [r[0] for r in typed.select(staging.pickup_month(typed)).distinct().collect()]
            if months or not self.mart.exists():
                self._refresh_mart(months)

    def _trips(self, months: list | None = None) -> DataFrame:
        """The version that counts of each trip, of all months or of these."""
        versions = self.spark.read.parquet(self.versions)
        if months is not None:
            versions = versions.where(in_months(months, "pickup_datetime"))
        return staging.shape(staging.with_key(staging.latest_typed(versions, VERSION_ORDER)))

    def _performance(self, staged: DataFrame) -> DataFrame:
        return marts.business_performance(enrich.enrich_trips(staged, self.zone_history))

    def _refresh_mart(self, months: list) -> None:
        fresh = self._performance(self._trips(months))
        if self.mart.exists():
            fresh = self.mart.read().where(~in_months(months, "report_month")).unionByName(fresh)
        self.mart.replace(fresh)

    def relabel(self) -> None:
        """Recompute the whole mart if a zone's current label changed since the last run."""
        current = current_zones(self.zone_history).select("locationid", "borough", "zone")
        if self.labels.exists() and same_rows(self.labels.read(), current):
            return
        if SharedFolder(self.spark, self.versions).holds("_SUCCESS"):
            self.mart.replace(self._performance(self._trips()))
        self.labels.replace(current)

    def run(self, landing_glob: str, checkpoint: str, schema: StructType, max_files_per_trigger: int = 1) -> None:
        """Process every landed file not yet in the checkpoint, then stop."""
        if self.zone_history is not None:
            self.relabel()
        run_to_end(trip_file_stream(self.spark, landing_glob, schema, max_files_per_trigger), self.apply, checkpoint)

    def result(self) -> DataFrame:
        return self._trips()

    def mart_result(self) -> DataFrame:
        return self.mart.read()


# Reference SQL (DuckDB): every yellow key, taken from the latest arrival that
# holds it, ties inside an arrival as in batch staging.
STREAM_STAGED_TRIPS_SQL = """
SELECT trip_id,
       CAST(CASE WHEN isnan(fare_amount) THEN NULL ELSE CAST(fare_amount AS VARCHAR) END AS DECIMAL(16,2)) AS fare_usd,
       tip_amount, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, strftime(tpep_pickup_datetime, '%a') AS day_of_week
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY trip_id
           ORDER BY landed_at DESC, tpep_pickup_datetime DESC NULLS LAST, tpep_dropoff_datetime DESC NULLS LAST,
                    fare_amount DESC NULLS LAST, tip_amount DESC NULLS LAST,
                    pulocationid DESC NULLS LAST, dolocationid DESC NULLS LAST) AS rn
  FROM (
    SELECT md5(coalesce(CAST(vendorid AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_')) AS trip_id, *
    FROM trip_records WHERE lower(trim(taxi_type)) = 'yellow') k) r
WHERE rn = 1
"""


# Reference SQL (DuckDB): the revenue mart over the streamed staging table.
STREAM_BUSINESS_PERFORMANCE_SQL = compose(
    [("staged", STREAM_STAGED_TRIPS_SQL), ("zone_history", ZONE_HISTORY_SQL), ("enriched", ENRICHED_CTE_BODY)],
    BUSINESS_PERFORMANCE_BODY,
)
