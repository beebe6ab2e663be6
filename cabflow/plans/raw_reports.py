"""Audits and reports straight off the raw trip rows.

Several reports count "exact whole-row repeats once": they deduplicate whole
rows with an aggregate, which pre-combines repeats inside each task before
the shuffle. Where a report only lists rows passing a filter, the filter runs
before the deduplication so only the survivors are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from cabflow.functions import clean_fare, month_start, seconds_between
from cabflow.functions.keys import key_moment, surrogate_key, trip_key
from cabflow.operators.checks import check_freshness
from cabflow.sources.trips import column_ci, yellow_rows

# File names of landed trip files: taxi type, year and zero-padded month.
TRIP_FILE_PATTERN = r"^(yellow|green|fhv|fhvhv)_tripdata_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$"

# The seven raw values the staging models read.
MODEL_RAW_COLUMNS = [
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "fare_amount",
    "tip_amount",
]


def raw_trip_key(df: DataFrame) -> Column:
    """The staging ``trip_id`` computed on raw column names."""
    return surrogate_key(
        column_ci(df, "vendorid", "bigint"),
        column_ci(df, "tpep_pickup_datetime", "timestamp_ntz"),
        types=[None, TimestampNTZType()],
    )


def distinct_yellow(raw: DataFrame) -> DataFrame:
    """Yellow rows with exact whole-row repeats counted once."""
    return yellow_rows(raw).dropDuplicates()


def pickup_month(df: DataFrame) -> Column:
    return month_start(F.col("tpep_pickup_datetime"))


def vendor_monthly_share(raw: DataFrame) -> DataFrame:
    """Monthly trips per vendor and the vendor's share of the month."""
    counts = (
        distinct_yellow(raw)
        .select(pickup_month(raw).alias("report_month"), "vendorid")
        .groupBy("report_month", "vendorid")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    month_total = F.sum("trips").over(Window.partitionBy("report_month"))
    return counts.select("report_month", "vendorid", "trips", (F.col("trips") / month_total).alias("share"))


def payment_type_mix(raw: DataFrame) -> DataFrame:
    """Monthly trips, fares and mean tip per payment type."""
    rows = distinct_yellow(raw)
    fare = F.when(~F.isnan("fare_amount"), F.col("fare_amount"))
    return (
        rows.select(pickup_month(rows).alias("report_month"), "payment_type", fare.alias("fare"), "tip_amount")
        .groupBy("report_month", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare").alias("fare_total"),
            F.avg("tip_amount").alias("avg_tip"),
        )
    )


def implausible_speed_trips(raw: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Distinct yellow rows whose distance over duration exceeds ``max_mph``."""
    y = yellow_rows(raw)
    secs = seconds_between(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    speed = F.col("trip_distance") / (F.col("duration_seconds") / 3600.0)
    candidates = y.withColumn("duration_seconds", secs).where(
        (F.col("duration_seconds") > 0) & F.col("trip_distance").isNotNull() & (speed > max_mph)
    )
    # dedupe after the filter: only the few fast rows are shuffled
    return candidates.dropDuplicates(y.columns).select(
        "source_file",
        "vendorid",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "trip_distance",
        "duration_seconds",
        speed.alias("speed_mph"),
    )


def key_collision_report(raw: DataFrame) -> DataFrame:
    """Staging keys whose raw rows hold more than one distinct tuple of model values."""
    y = yellow_rows(raw)
    # grouped by what the key is made of: its text would be shuffled with every row, once for each distinct count
    keyed = y.select(key_moment(F.col("tpep_pickup_datetime")).alias("moment"), "source_file", *MODEL_RAW_COLUMNS)
    agg = keyed.groupBy("vendorid", "moment").agg(
        F.min("tpep_pickup_datetime").alias("pickup_datetime"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(F.struct(*MODEL_RAW_COLUMNS)).alias("distinct_rows"),
        F.count_distinct("source_file").alias("source_files"),
    )
    key = trip_key(F.col("vendorid"), F.col("pickup_datetime")).alias("trip_id")
    return agg.where(F.col("distinct_rows") > 1).select(key, *[c for c in agg.columns if c != "moment"])


def file_reconciliation(raw: DataFrame) -> DataFrame:
    """Per yellow file: rows, distinct rows, distinct keys, keys also in other files.

    Whole-row copies are counted with one group-by over all columns (copies
    collapse in each task before the shuffle), then summed per file. Each
    key's set of files is collected per key; it is bounded by the number of
    landed files, not by rows, and is built partially in each task. The
    sets are exploded back to one row per (file, key) and counted per file.
    """
    y = yellow_rows(raw)
    copies = y.groupBy(*y.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_file_rows = copies.groupBy("source_file").agg(
        F.sum("__n").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    files_of_key = y.groupBy("vendorid", key_moment(F.col("tpep_pickup_datetime"))).agg(F.collect_set("source_file").alias("__files"))
    per_file_keys = (
        files_of_key.select(F.explode("__files").alias("source_file"), (F.size("__files") > 1).alias("__shared"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("distinct_keys"), F.count_if("__shared").alias("shared_keys"))
    )
    return per_file_rows.join(per_file_keys, "source_file").select(
        "source_file", "raw_rows", "distinct_rows", "distinct_keys", "shared_keys"
    )


def file_month(source_file: Column) -> Column:
    """First instant of the month named in a trip file name, NULL if unparsable."""
    ok = source_file.rlike(TRIP_FILE_PATTERN)
    year = F.regexp_extract(source_file, TRIP_FILE_PATTERN, 2).cast("int")
    month = F.regexp_extract(source_file, TRIP_FILE_PATTERN, 3).cast("int")
    return F.when(ok, F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)))


def late_row_report(raw: DataFrame) -> DataFrame:
    """Per landed file: rows with pickup inside, before or after the file's month."""
    is_yellow = F.lower(F.trim(F.col("taxi_type"))) == "yellow"
    pickup = F.when(is_yellow, F.col("tpep_pickup_datetime")).otherwise(F.col("pickup_datetime"))
    start = file_month(F.col("source_file"))
    rows = raw.select("source_file", "landed_at", pickup.alias("pickup"), start.alias("__start"))
    end = F.add_months(F.col("__start"), 1).cast("timestamp_ntz")
    parsed = file_month(F.col("source_file")).isNotNull()  # a grouping column

    def counted(cond: Column) -> Column:
        return F.when(parsed, F.count_if(cond))

    return rows.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("pickup").isNull()).alias("null_pickup_rows"),
        counted((F.col("pickup") >= F.col("__start")) & (F.col("pickup") < end)).alias("in_month_rows"),
        counted(F.col("pickup") < F.col("__start")).alias("earlier_rows"),
        counted(F.col("pickup") >= end).alias("later_rows"),
        F.min("pickup").alias("min_pickup"),
        F.max("pickup").alias("max_pickup"),
    )


def raw_duplicate_audit(raw: DataFrame) -> DataFrame:
    """Whole raw rows that occur more than once, with their number of copies.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def clean_fare_amounts(raw: DataFrame) -> DataFrame:
    """Yellow fares, and the fare with NULL as 0 rounded to cents."""
    y = yellow_rows(raw)
    return y.select("fare_amount", clean_fare(F.col("fare_amount")).alias("clean_fare"))


def check_source_freshness(raw: DataFrame, as_of=None, max_age_hours: int = 24 * 31) -> DataFrame:
    """Per taxi type: latest landing, its age in hours at ``as_of``, and staleness.

    ``as_of`` defaults to the latest landing over all types, so the report
    shows how far each type lags the freshest one.
    """
    if as_of is None:
        as_of = raw.agg(F.max("landed_at").alias("m")).first()["m"]
    out = check_freshness(raw, "landed_at", as_of, max_age_hours, group="taxi_type")
    return out.select("taxi_type", F.col("latest").alias("latest_landed_at"), "age_hours", "is_stale")


def approx_distinct_trips_per_month(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Raw rows and an HyperLogLog++ estimate of distinct trip keys per month."""
    y = yellow_rows(raw)
    return (
        y.select(pickup_month(y).alias("report_month"), raw_trip_key(y).alias("trip_id"))
        .groupBy("report_month")
        .agg(F.count(F.lit(1)).alias("raw_rows"), F.approx_count_distinct("trip_id", rsd).alias("approx_trips"))
    )


# Reference SQL (DuckDB) for the raw-row reports.
_YELLOW = "(SELECT * FROM trip_records WHERE lower(trim(taxi_type)) = 'yellow')"
_DISTINCT_YELLOW = f"(SELECT DISTINCT * FROM {_YELLOW} y)"
_TRIP_ID = (
    "md5(coalesce(CAST(vendorid AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || "
    "coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_'))"
)

VENDOR_MONTHLY_SHARE_SQL = f"""
SELECT report_month, vendorid, trips, trips / sum(trips) OVER (PARTITION BY report_month) AS share FROM (
  SELECT date_trunc('month', tpep_pickup_datetime) AS report_month, vendorid, CAST(count(*) AS BIGINT) AS trips
  FROM {_DISTINCT_YELLOW} d GROUP BY 1, 2) c
"""

PAYMENT_TYPE_MIX_SQL = f"""
SELECT date_trunc('month', tpep_pickup_datetime) AS report_month, payment_type, CAST(count(*) AS BIGINT) AS trips,
       sum(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) AS fare_total, avg(tip_amount) AS avg_tip
FROM {_DISTINCT_YELLOW} d GROUP BY 1, 2
"""

IMPLAUSIBLE_SPEED_TRIPS_SQL = f"""
SELECT source_file, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, duration_seconds,
       trip_distance / (duration_seconds / 3600.0) AS speed_mph
FROM (SELECT *, CAST(trunc(epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime) / 1000000.0) AS BIGINT) AS duration_seconds
      FROM {_DISTINCT_YELLOW} d) s
WHERE duration_seconds > 0 AND trip_distance IS NOT NULL AND trip_distance / (duration_seconds / 3600.0) > 100
"""

KEY_COLLISION_REPORT_SQL = f"""
SELECT trip_id, min(vendorid) AS vendorid, min(tpep_pickup_datetime) AS pickup_datetime,
       CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(DISTINCT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount, tip_amount)) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT source_file) AS BIGINT) AS source_files
FROM (SELECT {_TRIP_ID} AS trip_id, * FROM {_YELLOW} y) k
GROUP BY trip_id
HAVING count(DISTINCT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount, tip_amount)) > 1
"""

FILE_RECONCILIATION_SQL = f"""
WITH k AS (SELECT {_TRIP_ID} AS trip_id, * FROM {_YELLOW} y),
rows_per_file AS (
  SELECT source_file, CAST(count(*) AS BIGINT) AS raw_rows FROM k GROUP BY 1),
distinct_per_file AS (
  SELECT source_file, CAST(count(*) AS BIGINT) AS distinct_rows FROM (SELECT DISTINCT * FROM {_YELLOW} y) d GROUP BY 1),
pairs AS (SELECT DISTINCT trip_id, source_file FROM k),
files_per_key AS (SELECT trip_id, count(*) AS n FROM pairs GROUP BY 1)
SELECT r.source_file, r.raw_rows, d.distinct_rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE f.n > 1) AS BIGINT) AS shared_keys
FROM rows_per_file r JOIN distinct_per_file d USING (source_file)
JOIN pairs p USING (source_file) JOIN files_per_key f USING (trip_id)
GROUP BY r.source_file, r.raw_rows, d.distinct_rows
"""

LATE_ROW_REPORT_SQL = r"""
SELECT source_file, landed_at, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE pickup IS NULL) AS BIGINT) AS null_pickup_rows,
       CASE WHEN any_value(m) IS NULL THEN NULL ELSE CAST(count(*) FILTER (WHERE pickup >= m AND pickup < m + INTERVAL 1 MONTH) AS BIGINT) END AS in_month_rows,
       CASE WHEN any_value(m) IS NULL THEN NULL ELSE CAST(count(*) FILTER (WHERE pickup < m) AS BIGINT) END AS earlier_rows,
       CASE WHEN any_value(m) IS NULL THEN NULL ELSE CAST(count(*) FILTER (WHERE pickup >= m + INTERVAL 1 MONTH) AS BIGINT) END AS later_rows,
       min(pickup) AS min_pickup, max(pickup) AS max_pickup
FROM (
  SELECT source_file, landed_at,
         CASE WHEN lower(trim(taxi_type)) = 'yellow' THEN tpep_pickup_datetime ELSE pickup_datetime END AS pickup,
         CASE WHEN regexp_matches(source_file, '^(yellow|green|fhv|fhvhv)_tripdata_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$')
              THEN make_timestamp(CAST(regexp_extract(source_file, '_tripdata_([0-9]{4})-', 1) AS BIGINT),
                                  CAST(regexp_extract(source_file, '-([0-9]{2})\.parquet$', 1) AS BIGINT), 1, 0, 0, 0)
         END AS m
  FROM trip_records) s
GROUP BY source_file, landed_at
"""

RAW_DUPLICATE_AUDIT_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM trip_records GROUP BY ALL HAVING count(*) > 1
"""

CLEAN_FARE_AMOUNTS_SQL = f"""
SELECT fare_amount,
       CASE WHEN isnan(coalesce(fare_amount, 0)) THEN fare_amount
            ELSE CAST(round(CAST(CAST(coalesce(fare_amount, 0) AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS clean_fare
FROM {_YELLOW} y
"""

APPROX_DISTINCT_TRIPS_PER_MONTH_SQL = f"""
SELECT date_trunc('month', tpep_pickup_datetime) AS report_month, CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(DISTINCT {_TRIP_ID}) AS BIGINT) AS approx_trips
FROM {_YELLOW} y GROUP BY 1
"""

EXTRACT_TYPED_YELLOW_SQL = f"""
SELECT vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, fare_amount, tip_amount
FROM {_YELLOW} y
"""

STAGING_ROW_COUNT_SQL = f"""
SELECT CAST(count(DISTINCT {_TRIP_ID}) AS BIGINT) AS row_count FROM {_YELLOW} y
"""


def landing_lag_report(raw: DataFrame) -> DataFrame:
    """Per landed file: how many hours after the end of its month it landed.

    ``lag_hours`` is the whole hours from the first instant of the month
    after the file's month to ``landed_at`` (negative when a file landed
    before its month ended). Files whose name does not parse are absent.
    """
    files = raw.groupBy("source_file", "taxi_type", "landed_at").agg(F.count(F.lit(1)).alias("rows"))
    start = file_month(F.col("source_file"))
    month_end = F.add_months(start, 1).cast("timestamp_ntz")
    secs = seconds_between(month_end, F.col("landed_at"))
    lag = F.when(secs >= 0, F.floor(secs / 3600)).otherwise(F.ceil(secs / 3600)).cast("bigint")
    return files.where(start.isNotNull()).select(
        "source_file", "taxi_type", start.alias("file_month"), "landed_at", lag.alias("lag_hours"), "rows"
    )


LANDING_LAG_REPORT_SQL = r"""
SELECT source_file, taxi_type, m AS file_month, landed_at,
       CAST(trunc(epoch(landed_at - (m + INTERVAL 1 MONTH)) / 3600) AS BIGINT) AS lag_hours, rows
FROM (
  SELECT source_file, taxi_type, landed_at, CAST(count(*) AS BIGINT) AS rows,
         make_timestamp(CAST(regexp_extract(source_file, '_tripdata_([0-9]{4})-', 1) AS BIGINT),
                        CAST(regexp_extract(source_file, '-([0-9]{2})\.parquet$', 1) AS BIGINT), 1, 0, 0, 0) AS m
  FROM trip_records
  WHERE regexp_matches(source_file, '^(yellow|green|fhv|fhvhv)_tripdata_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$')
  GROUP BY 1, 2, 3) f
"""
