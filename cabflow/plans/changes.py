"""Which months of the staged trips changed, and who still has to follow.

A load notes the months it is about to change before it changes them. Each
table built from the staged trips asks for the months it hasn't followed yet and
reports them done after its own write, so a stop at any point repeats work
instead of losing a change.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class MonthChanges:
    """Changes stored under ``path``: a few small rows for each load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException:  # nothing noted yet
            return self.spark.createDataFrame([], schema)

    def note(self, months: Sequence[int | None] | None) -> None:
        """Note a change of these months (None in the list: trips without a pickup), or of all with ``None``."""
        change = uuid.uuid4().hex
        rows = [(change, True, None)] if months is None else [(change, False, m) for m in months]
        if rows:
            frame = self.spark.createDataFrame(rows, "change_id string, everything boolean, month int")
            frame.coalesce(1).write.mode("append").parquet(f"{self.path}/noted")

    def pending(self, follower: str) -> tuple[list[str], list[int | None] | None]:
        """Change ids that ``follower`` hasn't followed, and their months (``None``: all months)."""
        followed = self._read(f"followed/{follower}", "change_id string")
        noted = self._read("noted", "change_id string, everything boolean, month int")
        rows = noted.join(followed, "change_id", "left_anti").collect()  # a row for each month of the new loads
        ids = sorted({r["change_id"] for r in rows})
        return ids, None if any(r["everything"] for r in rows) else list({r["month"] for r in rows})

    def follow(self, follower: str, ids: Sequence[str]) -> None:
        """Report changes as followed."""
        if ids:
            frame = self.spark.createDataFrame([(i,) for i in ids], "change_id string")
            frame.coalesce(1).write.mode("append").parquet(f"{self.path}/followed/{follower}")


def in_months(months: Sequence[int | None], when: str) -> Column:
    """Whether the time ``when`` lies in one of these months (``yyyymm``; None: no time)."""
    value = F.year(when) * 100 + F.month(when)
    held = value.isin([m for m in months if m is not None])
    return F.when(F.col(when).isNull(), F.lit(None in months)).otherwise(held)
