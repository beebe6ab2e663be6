"""The bronze layout: raw rows partitioned by taxi type, year and month.

Partition values come from the landed file's name, not from the rows, so a
late row stays in the file it arrived with. Rows from a file whose name does
not parse are not written into the table but set aside in a quarantine
folder. Writes use dynamic partition overwrite: a rerun replaces exactly the
partitions it writes and never appends duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.trips import column_ci

# Landed trip file names: taxi type, four-digit year, zero-padded month.
FILE_NAME_PATTERN = r"^(yellow|green|fhv|fhvhv)_tripdata_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$"
PARTITION_COLUMNS = ["type", "year", "month"]


def with_file_partitions(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Add ``type``, ``year`` and ``month`` parsed from the file name (NULL for any other form,
    a name with folders included)."""
    name = column_ci(raw, file_col)
    ok = name.rlike(FILE_NAME_PATTERN)
    return raw.withColumns(
        {
            "type": F.when(ok, F.regexp_extract(name, FILE_NAME_PATTERN, 1)),
            "year": F.when(ok, F.regexp_extract(name, FILE_NAME_PATTERN, 2).cast("int")),
            "month": F.when(ok, F.regexp_extract(name, FILE_NAME_PATTERN, 3).cast("int")),
        }
    )


def write_bronze(raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write parsable rows under ``type=/year=/month=`` folders; quarantine the rest.

    No shuffle is needed: the rows of one landed file all belong to one
    partition, so each read task writes to one or a few partition folders,
    and a large month is still written by as many tasks as it has splits.
    """
    tagged = with_file_partitions(raw)
    good = tagged.where(F.col("type").isNotNull())
    bad = tagged.where(F.col("type").isNull()).drop(*PARTITION_COLUMNS)
    (
        good.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(table_path)
    )
    bad.write.mode("overwrite").parquet(quarantine_path)
    return good


def partition_report(table: DataFrame) -> DataFrame:
    """Rows per written partition, named as the file names give them."""
    return table.groupBy(F.col("type").alias("taxi_type"), "year", "month").agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB): rows per partition of the written bronze table.
BRONZE_PARTITIONS_SQL = r"""
SELECT regexp_extract(source_file, '^([a-z]+)_', 1) AS taxi_type,
       CAST(regexp_extract(source_file, '_([0-9]{4})-', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, '-([0-9]{2})\.parquet$', 1) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS rows
FROM trip_records
WHERE regexp_matches(source_file, '^(yellow|green|fhv|fhvhv)_tripdata_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$')
GROUP BY 1, 2, 3
"""


def read_landed_type(spark: SparkSession, root: str, taxi_type: str, schema=None) -> DataFrame:
    """Raw rows of one taxi type from a landing folder, whatever its layout.

    In the typed layout (``type=T/year=/month=``) the type is a partition
    filter and only that type's folders are listed. In the flat layout
    (``year=/month=``) all types share folders, so files are selected by
    name (``T_tripdata_*.parquet``) before any is opened.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        typed = reader.parquet(root)
        if "type" in typed.columns:
            return typed.where(F.col("type") == taxi_type).drop("type")
    except Exception:  # an empty or flat root may not infer a partition schema
        pass
    return reader.option("pathGlobFilter", f"{taxi_type}_tripdata_*.parquet").option("recursiveFileLookup", "true").parquet(root)
