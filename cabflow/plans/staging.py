"""Silver staging: one typed row per trip key from the yellow raw rows.

The trip key is the MD5 of vendor and pickup time (to the millisecond), so
different raw rows can share a key; the kept row is the greatest by pickup,
dropoff, fare, tip, pickup zone and dropoff zone, each descending with NULLs
last. Fares become ``decimal(16,2)``; hour and weekday are read from the
pickup time as written. Nothing is filtered: negative fares and durations
pass through.

Four ways to load it:

* :func:`stage_trips` - everything at once, one row per key;
* :func:`stage_versions` - landing by landing, late rows and corrections
  included, with the same result as everything at once;
* :func:`stage_increment` - the daily job: read the table's high-water mark,
  keep only newer rows, upsert them by key;
* :func:`replay_landings` - the result of running the daily job once per
  landing, in landing order, computed in a single pass (see its docstring).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.time import wall_clock

from cabflow.functions import day_name, format_currency, pickup_hour
from cabflow.functions.keys import key_moment, trip_key
from cabflow.operators.joins import join_stored, stored
from cabflow.operators.latest import latest_per_key
from cabflow.operators.tables import ParquetTable, SchemaChangeError
from cabflow.sources.trips import column_ci, typed_trip_columns, yellow_rows

STAGING_COLUMNS = [
    "trip_id",
    "fare_usd",
    "tip_amount",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_hour",
    "day_of_week",
]

# Tie-break order among raw rows sharing a key, all descending, NULLs last.
DEDUP_ORDER = [
    "pickup_datetime",
    "dropoff_datetime",
    "fare_amount",
    "tip_amount",
    "pickup_location_id",
    "dropoff_location_id",
]

# Stored beside the staging columns where versions are ranked: the fare as
# delivered, since two fares can round to the same cents.
VERSION_COLUMNS = ("fare_amount",)


def typed_rows(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Yellow rows as typed model keys (and any ``extra`` raw columns)."""
    y = yellow_rows(raw)
    return y.select(*typed_trip_columns(y), *[column_ci(y, c).alias(c) for c in extra])


def keyed_rows(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """:func:`typed_rows` with their ``trip_id``."""
    return with_key(typed_rows(raw, extra))


def with_key(typed: DataFrame) -> DataFrame:
    """Typed rows with their ``trip_id``."""
    return typed.select(trip_key(F.col("vendor_id"), F.col("pickup_datetime")).alias("trip_id"), *typed.columns)


def shape(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed, keyed rows to the nine staging columns (and any ``extra`` ones)."""
    return rows.select(
        "trip_id",
        format_currency(F.col("fare_amount")).alias("fare_usd"),
        "tip_amount",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        pickup_hour(F.col("pickup_datetime")).alias("pickup_hour"),
        day_name(F.col("pickup_datetime")).alias("day_of_week"),
        *extra,
    )


def dedupe(rows: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per ``trip_id`` by the staging tie-break order."""
    cols = ["trip_id"] + [c for c in rows.columns if c != "trip_id"]
    return latest_per_key(rows.select(*cols), "trip_id", order or DEDUP_ORDER)


def latest_typed(typed: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The typed row that counts for each trip.

    Rows are grouped by what the key is made of: its text takes more room than
    the rest of a row.
    """
    found = typed.withColumn("__moment", key_moment(F.col("pickup_datetime")))
    return latest_per_key(found, ["vendor_id", "__moment"], order or DEDUP_ORDER).select(*typed.columns)


def latest_versions(raw: DataFrame, order: list[str] | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """``dedupe(keyed_rows(raw, extra), order)`` with less to shuffle: the rows
    that stay get their key afterwards."""
    return with_key(latest_typed(typed_rows(raw, extra), order))


def load_table(table: ParquetTable, raw: DataFrame, extra: tuple[str, ...] = ()) -> None:
    """Write :func:`stage_trips` (and any ``extra`` typed columns) as the whole stored table.

    One shuffle brings a trip's rows together and each task a few months to write.
    Rows without a pickup share a key for each vendor: they are reduced before it.
    """
    typed = typed_rows(raw)
    undated = latest_typed(typed.where(F.col("pickup_datetime").isNull()))
    rows = typed.where(F.col("pickup_datetime").isNotNull()).unionByName(undated)
    key = ["__month", "vendor_id", "__moment"]
    found = rows.withColumns({"__month": pickup_month(rows), "__moment": key_moment(F.col("pickup_datetime"))})
    latest = latest_per_key(found.repartitionByRange(*key), key, DEDUP_ORDER).select(*typed.columns)
    table.overwrite(shape(with_key(latest), extra), clustered=True)


def stage_trips(raw: DataFrame) -> DataFrame:
    """The staging table built from all raw rows at once."""
    return shape(latest_versions(raw))


def pickup_month(df: DataFrame):
    """Calendar month of the pickup as ``yyyymm``; NULL for a NULL pickup."""
    return F.year("pickup_datetime") * 100 + F.month("pickup_datetime")


def staging_table(spark, path: str, hidden: tuple[str, ...] = (), name: str | None = None) -> ParquetTable:
    """The stored staging table, partitioned by pickup month (``yyyymm``).

    The key holds the pickup time, so a key never changes month and an
    upsert rewrites only the months its batch touches. ``hidden`` columns are
    stored to rank later versions of a trip against the stored one.
    """
    return ParquetTable(spark, path, partition_col="pickup_month", partition_of=pickup_month, hidden=hidden, name=name)


def stage_versions(table: ParquetTable, raw_batch: DataFrame, months: Sequence[int | None] | None = None) -> None:
    """Bring the greatest version of each trip in ``raw_batch`` into the table.

    A stored trip gives way only to a version that ranks above it by the
    staging tie-break order, so late rows and corrections count and the table
    equals staging everything at once, however the rows are cut into batches.
    The table needs the hidden columns of :data:`VERSION_COLUMNS`. ``months``
    are the batch's pickup months, where the caller knows them.
    """
    if not table.exists():
        load_table(table, raw_batch, VERSION_COLUMNS)
        return
    versions = shape(latest_versions(raw_batch), VERSION_COLUMNS)
    if months is None:
        months = table.partitions_of(keyed_rows(raw_batch))
    table.upsert(versions, "trip_id", order=DEDUP_ORDER, partitions=months)


def high_water_mark(table: ParquetTable):
    """Latest ``pickup_datetime`` in the table, or None when empty or absent."""
    if not table.exists():
        return None
    return table.read().agg(F.max("pickup_datetime").alias("m")).first()["m"]


def stage_increment(table: ParquetTable, raw_batch: DataFrame, policy: str = "fail", full_refresh: bool = False) -> DataFrame:
    """The daily staging job: filter by the high-water mark, dedupe, upsert.

    An absent or empty table loads the whole batch; otherwise only rows with
    pickup strictly after the table's latest pickup are kept (late, equal
    and NULL times are dropped). ``full_refresh`` skips the mark. The upsert
    rejects a batch whose columns differ from the table's under ``fail``,
    leaving the table unchanged. Returns the staged batch that was applied.
    """
    mark = None if full_refresh else high_water_mark(table)
    added = added_columns(table)
    absent = [c for c in added if c.lower() not in {name.lower() for name in raw_batch.columns}]
    if absent:
        raise SchemaChangeError(f"the batch lacks columns that were added to the table: {absent}")
    rows = keyed_rows(raw_batch, added)
    if mark is not None:
        rows = rows.where(F.col("pickup_datetime") > wall_clock(mark))
    batch = shape(dedupe(rows, [*DEDUP_ORDER, *added]), added)
    table.upsert(batch, "trip_id", policy=policy)
    return batch


def added_columns(table: ParquetTable) -> tuple[str, ...]:
    """Raw columns that :func:`add_columns` gave the stored table."""
    return tuple(c for c in table.schema().names if c not in STAGING_COLUMNS) if table.exists() else ()


def add_columns(table: ParquetTable, raw: DataFrame, columns: Sequence[str]) -> None:
    """Add raw columns to the stored table and fill them for all its trips.

    The values of a trip come from the raw row that staging keeps for it; of rows
    that are tied there, the one with the highest added values. Later daily runs
    load these columns too. Columns that the table has already stay as they are.
    """
    new = [c for c in columns if c not in table.schema().names]
    if new:
        kept = latest_versions(raw, [*DEDUP_ORDER, *new], tuple(new))
        table.add_values(kept.select("trip_id", pickup_month(kept).alias(table.partition_col), *new), "trip_id", new)


def replay_landings(raw: DataFrame, landing_col: str = "landed_at", target: DataFrame | None = None) -> DataFrame:
    """The table after running :func:`stage_increment` once per landing, in order.

    A landing is the set of yellow rows sharing ``landing_col``. Because the
    upsert never changes a kept row's pickup (the key holds it), the mark
    before landing k is simply the greatest pickup over landings 1..k-1 (and
    ``target``'s mark), whatever was filtered out before. So the whole
    sequence is one plan instead of one job per landing:

    1. per landing, the greatest pickup (a partial aggregate, one row per
       file, written as a table of its own);
    2. a running maximum over landings gives each landing's mark;
    3. rows strictly newer than their landing's mark are kept (the first
       landing into an empty target keeps everything);
    4. the latest landing holding a key wins, ties inside it as in staging.

    With ``target`` given (an existing staging table), its greatest pickup
    seeds the mark and its rows are replaced by any newer version.
    """
    rows = keyed_rows(raw, extra=(landing_col,))
    seed = None
    if target is not None:
        seed = target.agg(F.max("pickup_datetime").alias("m")).first()["m"]
    per_landing = rows.groupBy(landing_col).agg(F.max("pickup_datetime").alias("__landing_max"))
    prior = Window.orderBy(landing_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_landing.select(
        landing_col,
        F.greatest(F.max("__landing_max").over(prior), wall_clock(seed)).alias("__mark"),
        ((F.row_number().over(Window.orderBy(landing_col)) == 1) & F.lit(seed is None)).alias("__all"),
    )
    joined = join_stored(rows, marks, [landing_col])
    kept = joined.where(F.col("__all") | (F.col("pickup_datetime") > F.col("__mark"))).drop("__mark", "__all")
    winners = latest_per_key(kept, "trip_id", [landing_col] + DEDUP_ORDER)
    new_rows = shape(winners)
    if target is None:
        return new_rows
    keep_old = target.join(new_rows.select("trip_id"), "trip_id", "left_anti")
    return keep_old.select(*STAGING_COLUMNS).unionByName(new_rows)


def compare_tables(first: DataFrame, second: DataFrame, key: str = "trip_id") -> DataFrame:
    """Keys whose row is missing from one table or differs (NULL equal to NULL).

    Output: ``key, in_first, in_second``. Rows are compared exactly, as one
    struct per side, in a full outer join on the key (one row per key on
    each side, so no key fans out).
    """
    cols = [c for c in first.columns if c != key]

    def prints(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(*cols).alias(f"{name}_row"), F.lit(True).alias(f"in_{name}"))

    a, b = prints(first, "first"), prints(second, "second")
    j = a.join(b, key, "full_outer")
    same_row = F.col("first_row").eqNullSafe(F.col("second_row"))
    differs = F.col("in_first").isNull() | F.col("in_second").isNull() | ~same_row
    return j.where(differs).select(
        key,
        F.coalesce(F.col("in_first"), F.lit(False)).alias("in_first"),
        F.coalesce(F.col("in_second"), F.lit(False)).alias("in_second"),
    )


def staging_rerun_check(raw: DataFrame, path: str) -> DataFrame:
    """Store the table that all landings lead to, give them to the daily job
    again, and report keys that changed.

    No landing holds a pickup after the table's latest one any more, so the job may
    take them all at once.
    """
    table = staging_table(raw.sparkSession, path)
    first = stored(replay_landings(raw))
    table.overwrite(first)
    stage_increment(table, raw)
    return compare_tables(first, table.read())


# Reference SQL (DuckDB) for the staging table over the raw trip table.
STAGED_TRIPS_SQL = """
SELECT trip_id,
       CAST(CASE WHEN isnan(fare_amount) THEN NULL ELSE CAST(fare_amount AS VARCHAR) END AS DECIMAL(16,2)) AS fare_usd,
       tip_amount,
       tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       pulocationid AS pickup_location_id,
       dolocationid AS dropoff_location_id,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       strftime(tpep_pickup_datetime, '%a') AS day_of_week
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY trip_id
           ORDER BY tpep_pickup_datetime DESC NULLS LAST, tpep_dropoff_datetime DESC NULLS LAST,
                    fare_amount DESC NULLS LAST, tip_amount DESC NULLS LAST,
                    pulocationid DESC NULLS LAST, dolocationid DESC NULLS LAST) AS rn
  FROM (
    SELECT md5(coalesce(CAST(vendorid AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_')) AS trip_id,
           *
    FROM trip_records
    WHERE lower(trim(taxi_type)) = 'yellow'
  ) keyed
) ranked
WHERE rn = 1
"""

# Reference SQL (DuckDB): staging loaded landing by landing behind a strict
# high-water mark, written as the running maximum of earlier landings.
STAGED_INCREMENTAL_SQL = """
WITH k AS (
  SELECT md5(coalesce(CAST(vendorid AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_')) AS trip_id, *
  FROM trip_records WHERE lower(trim(taxi_type)) = 'yellow'),
l AS (SELECT landed_at, max(tpep_pickup_datetime) AS mx FROM k GROUP BY 1),
m AS (SELECT landed_at,
             max(mx) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark,
             row_number() OVER (ORDER BY landed_at) AS n
      FROM l),
kept AS (SELECT k.* FROM k JOIN m USING (landed_at) WHERE m.n = 1 OR k.tpep_pickup_datetime > m.mark),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY trip_id
           ORDER BY landed_at DESC, tpep_pickup_datetime DESC NULLS LAST, tpep_dropoff_datetime DESC NULLS LAST,
                    fare_amount DESC NULLS LAST, tip_amount DESC NULLS LAST,
                    pulocationid DESC NULLS LAST, dolocationid DESC NULLS LAST) AS rn
  FROM kept)
SELECT trip_id,
       CAST(CASE WHEN isnan(fare_amount) THEN NULL ELSE CAST(fare_amount AS VARCHAR) END AS DECIMAL(16,2)) AS fare_usd,
       tip_amount, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, strftime(tpep_pickup_datetime, '%a') AS day_of_week
FROM ranked WHERE rn = 1
"""

# A correct rerun changes nothing, so the check lists no keys.
STAGING_RERUN_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS trip_id, CAST(NULL AS BOOLEAN) AS in_first, CAST(NULL AS BOOLEAN) AS in_second WHERE false
"""


def batch_schema_diff(table: ParquetTable, batch: DataFrame) -> DataFrame:
    """Columns a batch adds, drops or retypes relative to the stored table."""
    from cabflow.operators.tables import schema_diff_frame

    return schema_diff_frame(table.spark, table.schema(), batch.schema)
