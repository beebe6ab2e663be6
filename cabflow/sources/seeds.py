"""Seed files: small dimension tables kept as quoted CSV with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

ZONE_SEED_SCHEMA = StructType(
    [
        StructField("locationid", LongType()),
        StructField("borough", StringType()),
        StructField("zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)


def read_csv_seed(spark: SparkSession, path: str, schema: StructType = ZONE_SEED_SCHEMA) -> DataFrame:
    """Read a seed CSV with an explicit schema.

    Text is kept as written: only an empty field is NULL, so ``N/A`` and
    ``Unknown`` stay values. Header names are matched by position.
    """
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
