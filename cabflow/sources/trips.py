"""Raw trip records: reading, selecting a taxi type, and typed extraction.

Raw rows of all four taxi types share one table. Column names in the public
files vary in case between years (``VendorID`` against ``vendorid``), so every
lookup here resolves names without regard to case, and a key that a file does
not carry reads as NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import DataType, DoubleType, LongType, StructType, TimestampNTZType

from cabflow.functions.time import wall_clock

# The seven raw keys the models use: source name, Spark type, staging name.
TRIP_KEYS: list[tuple[str, DataType, str]] = [
    ("vendorid", LongType(), "vendor_id"),
    ("tpep_pickup_datetime", TimestampNTZType(), "pickup_datetime"),
    ("tpep_dropoff_datetime", TimestampNTZType(), "dropoff_datetime"),
    ("pulocationid", LongType(), "pickup_location_id"),
    ("dolocationid", LongType(), "dropoff_location_id"),
    ("fare_amount", DoubleType(), "fare_amount"),
    ("tip_amount", DoubleType(), "tip_amount"),
]


def read_trip_records(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read raw trip rows from Parquet at ``path`` (a file, folder or glob)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# Names some years of the public files use for the model keys.
KEY_ALIASES: dict[str, tuple[str, ...]] = {
    "vendorid": ("vendor_id", "vendor_name"),
    "tpep_pickup_datetime": ("trip_pickup_datetime", "pickup_datetime"),
    "tpep_dropoff_datetime": ("trip_dropoff_datetime", "dropoff_datetime"),
    "fare_amount": ("fare_amt",),
    "tip_amount": ("tip_amt",),
}


def column_ci(df: DataFrame, name: str, data_type: DataType | None = None, aliases: tuple[str, ...] = ()) -> Column:
    """Column ``name`` of ``df`` matched without regard to case.

    ``aliases`` are tried in order when ``name`` itself is absent. When
    ``df`` has none of them, a typed NULL literal is returned, so an absent
    key reads as NULL.
    """
    lowered = {c.lower(): c for c in df.columns}
    actual = next((lowered[n.lower()] for n in (name, *aliases) if n.lower() in lowered), None)
    if actual is None:
        return F.lit(None).cast(data_type) if data_type is not None else F.lit(None)
    c = df[actual]
    return c.cast(data_type) if data_type is not None else c


def of_taxi_type(df: DataFrame, taxi_type: str = "yellow") -> DataFrame:
    """Rows whose taxi type, trimmed and lower-cased, equals ``taxi_type``."""
    return df.where(F.lower(F.trim(column_ci(df, "taxi_type"))) == F.lit(taxi_type.lower()))


def yellow_rows(df: DataFrame) -> DataFrame:
    """Yellow trip rows, the input of staging; repeated rows stay repeated."""
    return of_taxi_type(df, "yellow")


def typed_trip_columns(df: DataFrame, keys=TRIP_KEYS, aliases: dict | None = None) -> list[Column]:
    """The seven model keys of ``df``, cast and renamed to staging names.

    ``aliases`` maps a key to other names to try when the key is absent
    (see ``KEY_ALIASES`` for the ones older files use).
    """
    aliases = aliases or {}
    return [column_ci(df, src, t, tuple(aliases.get(src, ()))).alias(dst) for src, t, dst in keys]


def extract_typed(df: DataFrame, keys=TRIP_KEYS, aliases: dict | None = None) -> DataFrame:
    """Project raw rows to the typed, renamed model keys; other columns drop."""
    return df.select(*typed_trip_columns(df, keys, aliases))


def extract_typed_yellow(df: DataFrame) -> DataFrame:
    """Typed model keys of the yellow rows only."""
    return extract_typed(yellow_rows(df))


def read_new_landings(df: DataFrame, after=None) -> DataFrame:
    """Rows of files landed strictly after ``after`` (a timestamp or None).

    ``after=None`` returns every row. The filter is on ``landed_at``, so on a
    landed table partitioned or sorted by landing time it prunes whole files.
    """
    if after is None:
        return df
    return df.where(F.col("landed_at") > wall_clock(after))


def read_landing_mark(spark: SparkSession, state_path: str):
    """The stored landing watermark, or None before the first run."""
    from pyspark.errors import AnalysisException

    try:
        row = spark.read.parquet(state_path).agg(F.max("landed_at").alias("m")).first()
    except AnalysisException:
        return None
    return row["m"]


def process_new_landings(spark: SparkSession, raw: DataFrame, state_path: str, process) -> object:
    """Hand the rows landed after the stored mark to ``process``, then store the new mark.

    The new mark is read before the rows, so files that land meanwhile wait for
    the next run. It is stored only after ``process`` returns: a failure in
    between reads the same files again instead of losing them, so ``process``
    must be safe to repeat for the same rows (an upsert is). Returns the new
    mark; without new rows ``process`` isn't called.
    """
    mark = read_landing_mark(spark, state_path)
    rows = read_new_landings(raw, mark)
    latest = rows.agg(F.max("landed_at").alias("m")).first()["m"]
    if latest is None:
        return mark
    process(rows.where(F.col("landed_at") <= wall_clock(latest)))
    spark.createDataFrame([(latest,)], "landed_at timestamp_ntz").write.mode("append").parquet(state_path)
    return latest
