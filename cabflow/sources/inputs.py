"""The input tables of the workload, read from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = ("trip_records", "zone_lookup", "zone_revisions", "origin_files", "landed_objects", "ingest_runs")


@dataclass
class Inputs:
    """Reads ``{folder}/{table}.parquet`` for each input table."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def trip_records(self) -> DataFrame:
        return self.table("trip_records")

    def zone_lookup(self) -> DataFrame:
        return self.table("zone_lookup")

    def zone_revisions(self) -> DataFrame:
        return self.table("zone_revisions")

    def origin_files(self) -> DataFrame:
        return self.table("origin_files")

    def origin_bodies(self) -> DataFrame:
        return self.table("origin_bodies")

    def landed_objects(self) -> DataFrame:
        return self.table("landed_objects")

    def ingest_runs(self) -> DataFrame:
        return self.table("ingest_runs")
