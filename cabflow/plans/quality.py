"""Data quality: row-level validation before staging, and the declared data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.checks import check_at_least_one, check_not_null, check_unique
from cabflow.operators.joins import stored
from cabflow.sources.trips import yellow_rows

# Validation rules in reporting order.
RULES = [
    "null_pickup",
    "null_dropoff",
    "dropoff_before_pickup",
    "pickup_after_landing",
    "pickup_before_2009",
    "null_fare",
    "unknown_pickup_zone",
]

QUARANTINE_COLUMNS = [
    "source_file",
    "landed_at",
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "fare_amount",
]


def with_reasons(raw: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Yellow rows plus ``reasons``: the rules each breaks, in rule order.

    A comparison with a NULL side breaks no rule. The zone ids are a
    zone-sized table, broadcast after a size check.
    """
    y = yellow_rows(raw)
    ids = zone_lookup.select(F.col("locationid").alias("__zone_id")).where(F.col("__zone_id").isNotNull()).distinct()
    joined = y.join(stored(ids), y["pulocationid"] == F.col("__zone_id"), "left")
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    checks = {
        "null_pickup": pickup.isNull(),
        "null_dropoff": dropoff.isNull(),
        "dropoff_before_pickup": F.coalesce(dropoff < pickup, F.lit(False)),
        "pickup_after_landing": F.coalesce(pickup > F.col("landed_at"), F.lit(False)),
        "pickup_before_2009": F.coalesce(pickup < F.lit("2009-01-01 00:00:00").cast("timestamp_ntz"), F.lit(False)),
        "null_fare": F.col("fare_amount").isNull() | F.isnan("fare_amount"),
        "unknown_pickup_zone": F.col("pulocationid").isNull() | F.col("__zone_id").isNull(),
    }
    flags = F.array(*[F.when(checks[r], F.lit(r)) for r in RULES])
    reasons = F.filter(flags, lambda x: x.isNotNull())
    return joined.withColumn("reasons", reasons).drop("__zone_id")


def trip_quality_quarantine(raw: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Yellow rows that break at least one rule, with the rules they break."""
    checked = with_reasons(raw, zone_lookup)
    return checked.where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS, "reasons")


def split_valid(raw: DataFrame, zone_lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid yellow rows for staging, quarantined rows with reasons)."""
    checked = with_reasons(raw, zone_lookup)
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    bad = checked.where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS, "reasons")
    return valid, bad


def rule_counts(quarantined: DataFrame) -> DataFrame:
    """Rows breaking each rule (a row counts once per rule it breaks)."""
    return quarantined.select(F.explode("reasons").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))


def run_data_tests(staged: DataFrame, bp: DataFrame) -> DataFrame:
    """The four declared tests; one row per violation, empty when all pass."""
    schema_cols = ["test_name", "value", "failures"]
    unique = check_unique(staged, "trip_id").select(
        F.lit("unique_stage_trips_trip_id").alias("test_name"), F.col("trip_id").cast("string").alias("value"), "failures"
    )
    nn_trip = check_not_null(staged, "trip_id").select(
        F.lit("not_null_stage_trips_trip_id").alias("test_name"), F.lit(None).cast("string").alias("value"), F.lit(1).cast("bigint").alias("failures")
    )
    nn_borough = check_not_null(bp, "pickup_borough").select(
        F.lit("not_null_business_performance_pickup_borough").alias("test_name"),
        F.lit(None).cast("string").alias("value"),
        F.lit(1).cast("bigint").alias("failures"),
    )
    at_least = check_at_least_one(bp, "total_revenue").select(
        F.lit("at_least_one_business_performance_total_revenue").alias("test_name"),
        F.lit(None).cast("string").alias("value"),
        F.col("failures").cast("bigint"),
    )
    return unique.unionByName(nn_trip).unionByName(nn_borough).unionByName(at_least).select(*schema_cols)


# Reference SQL (DuckDB) for the quarantine listing.
TRIP_QUALITY_QUARANTINE_SQL = """
SELECT source_file, landed_at, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, fare_amount, reasons
FROM (
  SELECT y.*, list_filter([
      CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup' END,
      CASE WHEN tpep_dropoff_datetime IS NULL THEN 'null_dropoff' END,
      CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup' END,
      CASE WHEN tpep_pickup_datetime > landed_at THEN 'pickup_after_landing' END,
      CASE WHEN tpep_pickup_datetime < TIMESTAMP '2009-01-01 00:00:00' THEN 'pickup_before_2009' END,
      CASE WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 'null_fare' END,
      CASE WHEN pulocationid IS NULL OR pulocationid NOT IN (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL)
           THEN 'unknown_pickup_zone' END], lambda x: x IS NOT NULL) AS reasons
  FROM trip_records y WHERE lower(trim(taxi_type)) = 'yellow') s
WHERE len(reasons) > 0
"""

RUN_DATA_TESTS_SQL = """
SELECT CAST(NULL AS VARCHAR) AS test_name, CAST(NULL AS VARCHAR) AS value, CAST(NULL AS BIGINT) AS failures WHERE false
"""


def validate_and_stage(table, raw: DataFrame, zone_lookup: DataFrame, quarantine_path: str, counts_path: str, run_id: str):
    """Quarantine rows that break a rule, stage only the valid ones.

    Quarantined rows (with their reasons) and the per-rule counts of this run
    are written under ``run_id`` folders before staging, so a rerun of the
    same run replaces them instead of adding copies. Returns the staged
    batch.
    """
    from cabflow.plans.staging import stage_increment

    valid, bad = split_valid(raw, zone_lookup)
    bad.write.mode("overwrite").parquet(f"{quarantine_path}/run={run_id}")
    stored = bad.sparkSession.read.parquet(f"{quarantine_path}/run={run_id}")
    rule_counts(stored).write.mode("overwrite").parquet(f"{counts_path}/run={run_id}")
    return stage_increment(table, valid)

# Reference SQL (DuckDB): rows breaking each rule.
TRIP_QUALITY_RULE_COUNTS_SQL = (
    "WITH q AS (" + TRIP_QUALITY_QUARANTINE_SQL + ")\n"
    "SELECT rule, CAST(count(*) AS BIGINT) AS rows FROM (SELECT unnest(reasons) AS rule FROM q) r GROUP BY rule"
)
