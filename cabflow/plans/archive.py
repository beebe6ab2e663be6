"""The monthly revenue mart from the whole archive of published trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cabflow.operators.joins import stored
from cabflow.plans.build import Build
from cabflow.sources import drift, ingest
from cabflow.sources.objects import listing
from cabflow.sources.trips import TRIP_KEYS

KEYS = StructType([StructField(name, kind) for name, kind, _ in TRIP_KEYS])


def land_archive(first_year: int, last_year: int, origin_files: DataFrame, origin_bodies: DataFrame, root: str) -> DataFrame:
    """Land every file of these years below ``root``; returns the stored statuses.

    Files that are there already are skipped, so a restarted run copies the rest.
    """
    spark = origin_files.sparkSession
    tasks = ingest.manifest_for_years(spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year")))
    nothing = spark.createDataFrame([], "object_key string")
    return ingest.land_delivered(tasks, nothing, origin_files, origin_bodies, root, f"{root}/landing_status")


def landed_yellow_trips(build: Build, root: str) -> DataFrame:
    """Yellow trips of every file landed below ``root``, whatever its columns.

    Files that aren't readable are listed in the silver layer's table
    ``unreadable_files`` and add no rows.
    """
    name = F.substring_index("object_key", "/", -1)
    files = listing(build.spark, root).where(F.col("object_key").startswith(ingest.BRONZE_PREFIX) & name.startswith("yellow_tripdata_"))
    described = stored(drift.schemas_of_objects(files, root))
    build.layers.save("silver", "unreadable_files", described.where("NOT readable").select("object_key"))
    return drift.read_by_name(build.spark, described, root, KEYS).withColumn("taxi_type", F.lit("yellow"))


def archive_performance(build: Build, revisions: DataFrame, root: str) -> DataFrame:
    """Stage, enrich and sum up all landed yellow trips; returns the stored mart.

    Trips are deduplicated across files, in whatever order they are read.
    """
    build.snapshot(revisions)
    build.stage_rows(landed_yellow_trips(build, root))
    build.enrich()
    build.mart("business_performance")
    return build.layers.read("gold", "business_performance")
