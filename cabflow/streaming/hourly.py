"""Hourly pickup counts per zone over an event-time stream, with late rows kept.

Event time is the yellow pickup time. Before each arrival (one landing time)
the watermark is the greatest pickup over kept rows of earlier arrivals
minus an allowed delay. A row is discarded, in this order, for a NULL pickup,
a pickup after its own landing, or a pickup earlier than the watermark; the
discarded rows go to a quarantine table with the reason and the watermark,
instead of disappearing. Kept rows are counted per hour window and zone.

Spark's built-in windowed aggregation drops late data only when its whole
window is closed and cannot hand the dropped rows over, so the watermark is
tracked explicitly. Late rows never raise the maximum (they lie below it),
so each arrival's watermark is a running maximum over earlier arrivals: a set of
arrivals is classified in one pass (:func:`classify`). The greatest pickup is
kept for each arrival, so an arrival of several files may be spread over
micro-batches, and a micro-batch may hold several arrivals.

State, under one folder, written so that a replayed micro-batch rewrites
what it wrote before:

* ``marks/batch=N``      greatest kept pickup of each arrival in batch N (the
                         commit mark, written last);
* ``open/slot=S``        counts of windows that may still change, in two
                         alternating slots (batch N reads slot of N-1, writes
                         its own);
* ``emitted/batch=N``    windows closed by batch N, emitted once;
* ``quarantine/batch=N`` rows discarded by batch N.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


from cabflow.functions.time import hour_start, wall_clock
from pyspark.sql.types import StructType

from cabflow.operators.joins import join_stored, stored
from cabflow.sources.trips import yellow_rows
from cabflow.streaming.arrivals import run_to_end, trip_file_stream

QUARANTINE_COLUMNS = ["source_file", "landed_at", "tpep_pickup_datetime", "pulocationid", "reason", "watermark"]


MARKS = "batch_id bigint, landed_at timestamp_ntz, max_pickup timestamp_ntz"


def arrival_marks(rows: DataFrame) -> DataFrame:
    """``landed_at`` and ``max_pickup``, the greatest usable pickup, of each arrival."""
    pickup = F.col("tpep_pickup_datetime")
    return yellow_rows(rows).groupBy("landed_at").agg(F.max(F.when(pickup <= F.col("landed_at"), pickup)).alias("max_pickup"))


def classify(rows: DataFrame, marks: DataFrame, delay: datetime.timedelta) -> DataFrame:
    """Yellow rows with ``reason`` (NULL when kept) and ``watermark`` at arrival.

    ``marks`` holds :func:`arrival_marks` of these and all earlier rows, in one
    or more rows for each arrival. Arrivals are the distinct ``landed_at``
    values, applied in order; there is one per landing, so ordering them is a
    small window.
    """
    pickup = F.col("tpep_pickup_datetime")
    earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    highest = marks.groupBy("landed_at").agg(F.max("max_pickup").alias("max_pickup")).select("landed_at", F.max("max_pickup").over(earlier).alias("before"))
    watermark = F.timestamp_add("SECOND", F.lit(-int(delay.total_seconds())), F.col("before"))
    j = join_stored(yellow_rows(rows), highest.select("landed_at", watermark.alias("watermark")), ["landed_at"])
    reason = (
        F.when(pickup.isNull(), F.lit("null_pickup"))
        .when(pickup > F.col("landed_at"), F.lit("pickup_after_landing"))
        .when(pickup < F.col("watermark"), F.lit("late"))
    )
    return j.withColumn("reason", reason)


def hourly_counts(kept: DataFrame) -> DataFrame:
    """Trips per (hour window, pickup zone) of kept rows."""
    start = hour_start(F.col("tpep_pickup_datetime"))
    return kept.groupBy(start.alias("window_start"), F.col("pulocationid")).agg(F.count(F.lit(1)).alias("trips")).select(
        "window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"), "pulocationid", "trips"
    )


def batch_hourly_pickups(raw: DataFrame, delay: datetime.timedelta) -> tuple[DataFrame, DataFrame]:
    """All arrivals at once: (hourly counts of kept rows, quarantined rows)."""
    classified = classify(raw, arrival_marks(raw), delay)
    kept = classified.where(F.col("reason").isNull())
    return hourly_counts(kept), classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


class HourlyPickupStream:
    """The streaming job and its stored state."""

    def __init__(self, spark: SparkSession, root: str, delay: datetime.timedelta = datetime.timedelta(days=7)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.delay = delay

    def _read(self, sub: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{sub}")
        except AnalysisException:
            return None

    def _marks(self) -> DataFrame:
        marks = self._read("marks")
        return self.spark.createDataFrame([], MARKS) if marks is None else marks.select("batch_id", "landed_at", "max_pickup")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        known = self._marks().where(F.col("batch_id") < batch_id)
        last = known.agg(F.max("batch_id")).first()[0]
        own = stored(arrival_marks(batch))
        marks = stored(known.select("landed_at", "max_pickup").unionByName(own))
        # each use reads its few columns from the landed files again: a large landing isn't held in memory
        classified = classify(batch, marks, self.delay)
        quarantine = classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        quarantine.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
        counts = hourly_counts(classified.where(F.col("reason").isNull()))
        previous = None if last is None else self._read(f"open/slot={last % 2}")
        if previous is not None:
            counts = previous.unionByName(counts)
        merged = stored(counts.groupBy("window_start", "window_end", "pulocationid").agg(F.sum("trips").alias("trips")))
        # more files of the latest arrival may follow, so windows close by what landed before it
        newest = marks.agg(F.max("landed_at")).first()[0]
        before = marks.where(F.col("landed_at") < wall_clock(newest)).agg(F.max("max_pickup")).first()[0]
        closed = F.lit(False) if before is None else F.col("window_end") <= wall_clock(before - self.delay)
        merged.where(closed).write.mode("overwrite").parquet(f"{self.root}/emitted/batch={batch_id}")
        merged.where(~closed).write.mode("overwrite").parquet(f"{self.root}/open/slot={batch_id % 2}")
        commit = self.spark.createDataFrame([(batch_id, None, None)], MARKS)  # also for a batch without yellow rows
        done = own.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "landed_at", "max_pickup").unionByName(commit)
        done.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/marks/batch={batch_id}")

    def run(self, landing_glob: str, checkpoint: str, schema: StructType, max_files_per_trigger: int = 1) -> None:
        """Process every landed file not yet in the checkpoint, then stop."""
        run_to_end(trip_file_stream(self.spark, landing_glob, schema, max_files_per_trigger), self.apply, checkpoint)

    def windows(self) -> DataFrame:
        """Every window so far: emitted (final) ones and those still open."""
        last = self._marks().agg(F.max("batch_id")).first()[0]
        cols = ["window_start", "window_end", "pulocationid", "trips"]
        emitted = self._read("emitted")
        parts = [] if emitted is None else [emitted.select(*cols)]
        if last is not None:
            opened = self._read(f"open/slot={last % 2}")
            if opened is not None:
                parts.append(opened.select(*cols))
        if not parts:
            return self.spark.createDataFrame([], "window_start timestamp_ntz, window_end timestamp_ntz, pulocationid bigint, trips bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def quarantined(self) -> DataFrame:
        q = self._read("quarantine")
        if q is None:
            return self.spark.createDataFrame([], ", ".join(
                ["source_file string", "landed_at timestamp_ntz", "tpep_pickup_datetime timestamp_ntz", "pulocationid bigint", "reason string", "watermark timestamp_ntz"]
            ))
        return q.select(*QUARANTINE_COLUMNS)


# Reference SQL (DuckDB): arrivals classified with running-maximum watermarks
# (seven days of allowed delay), counted per hour and zone.
_CLASSIFIED_SQL = """
WITH y AS (SELECT * FROM trip_records WHERE lower(trim(taxi_type)) = 'yellow'),
a AS (SELECT landed_at,
             max(CASE WHEN tpep_pickup_datetime IS NOT NULL AND NOT (tpep_pickup_datetime > landed_at)
                      THEN tpep_pickup_datetime END) AS mx
      FROM y GROUP BY landed_at),
m AS (SELECT landed_at,
             max(mx) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 7 DAY AS watermark
      FROM a)
SELECT y.*, m.watermark,
       CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
            WHEN tpep_pickup_datetime > y.landed_at THEN 'pickup_after_landing'
            WHEN tpep_pickup_datetime < m.watermark THEN 'late' END AS reason
FROM y JOIN m USING (landed_at)
"""

HOURLY_PICKUP_COUNTS_SQL = "WITH c AS (" + _CLASSIFIED_SQL + """)
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start,
       date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       pulocationid, CAST(count(*) AS BIGINT) AS trips
FROM c WHERE reason IS NULL GROUP BY 1, 2, 3
"""

LATE_ROW_QUARANTINE_SQL = "WITH c AS (" + _CLASSIFIED_SQL + """)
SELECT source_file, landed_at, tpep_pickup_datetime, pulocationid, reason, watermark
FROM c WHERE reason IS NOT NULL
"""
