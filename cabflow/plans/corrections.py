"""Corrections to a stored build: a new zone revision, or a trip file that proved wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.time import wall_clock
from cabflow.operators.joins import stored
from cabflow.plans import staging
from cabflow.plans.build import Build
from cabflow.plans.changes import in_months
from cabflow.plans.enrich import UNKNOWN


def apply_zone_revision(build: Build, revisions: DataFrame, at) -> DataFrame:
    """Bring the zone revision of time ``at`` into the zone history, the enriched
    trips and the marts by borough and zone.

    Returns a row for each zone that got a new version: its labels before and
    after, and the ``trips`` and ``revenue`` that carry them. Applying the revision
    again changes nothing.
    """
    build.snapshot(revisions.where(F.col("revised_at") <= wall_clock(at)))
    build.enrich()
    for mart in ("business_performance", "demand_analysis"):
        build.mart(mart)
    history = build.history.read()

    def labels(when: str, prefix: str) -> DataFrame:
        named = [F.coalesce(c, F.lit(UNKNOWN)).alias(f"{prefix}_{c}") for c in ("borough", "zone")]
        return history.where(F.col(when) == wall_clock(at)).select("locationid", *named)

    trips = build.staged.read().groupBy(F.col("pickup_location_id").alias("locationid")).agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_usd").alias("revenue"))
    found = labels("valid_from", "new").join(labels("valid_to", "old"), "locationid", "left").join(trips, "locationid", "left")
    before = [F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("old_borough", "old_zone")]
    count, revenue = F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), F.col("revenue").cast("decimal(26,2)").alias("revenue")
    return stored(found.select("locationid", *before, "new_borough", "new_zone", count, revenue))


def withdraw_file(build: Build, raw_table: str, file: str) -> DataFrame:
    """Take a landed file out of the catalog's ``raw_table`` (partitioned by
    ``source_file``) and out of every table built from it.

    Trips that its rows had replaced come back from the other files; only months
    that the file touches are read and written. The file's raw rows go last, so a
    run that stops is repeated from the start. Returns a row for each staged trip
    that changed: ``removed``, or ``restored`` from another file.
    """
    raw = build.spark.table(raw_table)
    wrong = staging.keyed_rows(raw.where(F.col("source_file") == file))
    months = build.staged.partitions_of(wrong)
    ids = stored(wrong.select("trip_id").distinct())
    others = raw.where((F.col("source_file") != file) & in_months(months, "tpep_pickup_datetime"))
    again = staging.keyed_rows(others).join(ids, "trip_id", "left_semi")
    again = stored(staging.shape(staging.dedupe(again), staging.VERSION_COLUMNS))
    before = build.staged.read_partitions(months, hidden=True)
    report = stored(_changed_trips(before.join(ids, "trip_id", "left_semi"), again))
    if months:
        build.changes.note(months)
        build.staged.replace_partitions(before.join(ids, "trip_id", "left_anti").unionByName(again), months)
    build.enrich()
    build.mart("business_performance")
    quoted = file.replace("\\", "\\\\").replace("'", "\\'")
    build.spark.sql(f"ALTER TABLE {raw_table} DROP IF EXISTS PARTITION (source_file = '{quoted}')")
    return report


def _changed_trips(old: DataFrame, new: DataFrame) -> DataFrame:
    values = F.struct(*staging.STAGING_COLUMNS)
    pairs = old.select("trip_id", values.alias("old")).join(new.select("trip_id", values.alias("new")), "trip_id", "left")
    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "trip_id",
        F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("effect"),
        F.col("old.pickup_datetime").alias("pickup_datetime"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("fare_usd", "dropoff_datetime") for side in ("old", "new")],
    )
