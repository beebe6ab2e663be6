"""Declarative data tests. Each returns the violating rows; no rows means pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.time import wall_clock
from cabflow.functions.time import seconds_between


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("failures"))
        .where(F.col("failures") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_at_least_one(df: DataFrame, column: str) -> DataFrame:
    """One row when ``column`` has no non-NULL value (also on an empty table).

    The row carries ``failures``, the table's row count.
    """
    return df.agg(
        F.count(F.col(column)).alias("non_null"), F.count(F.lit(1)).alias("failures")
    ).where(F.col("non_null") == 0).select("failures")


def check_freshness(df: DataFrame, ts: str, as_of, max_age_hours: int, group: str | None = None) -> DataFrame:
    """Latest ``ts`` per ``group`` and whether it is older than ``max_age_hours``.

    ``age_hours`` is the whole hours from the latest value to ``as_of``,
    rounded toward zero and negative for a value after ``as_of``. ``is_stale``
    compares exactly: ``as_of - latest > max_age_hours`` hours.
    """
    as_of_col = wall_clock(as_of)
    grouped = df.groupBy(group) if group else df.groupBy()
    latest = grouped.agg(F.max(ts).alias("latest"))
    secs = seconds_between(F.col("latest"), as_of_col)
    age_hours = F.when(secs >= 0, F.floor(secs / 3600)).otherwise(F.ceil(secs / 3600)).cast("bigint")
    stale = F.timestamp_add("HOUR", F.lit(max_age_hours), F.col("latest")) < as_of_col
    cols = ([group] if group else []) + [F.col("latest"), age_hours.alias("age_hours"), stale.alias("is_stale")]
    return latest.select(*cols)
