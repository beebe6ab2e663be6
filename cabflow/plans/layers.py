"""Per-environment namespaces (bronze, silver, gold, snapshots) and the jobs
that manage them: creating and dropping layers, publishing views, cloning a
prod layer into dev, and reporting a layer's tables.

A layer is a Spark database named ``<prefix><env>_<layer>`` whose location is
``<root>/<env>/<layer>``, so managed tables land in the shared folder. Reads
in the ``dev`` environment come from dev sources; any other environment
reads prod sources.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold", "snapshots")


@dataclass
class Layers:
    """Names, locations and read/write routing for one environment."""

    spark: SparkSession
    root: str
    env: str = "dev"
    prefix: str = ""

    def database(self, layer: str, env: str | None = None) -> str:
        return f"{self.prefix}{env or self.env}_{layer}".lower()

    def location(self, layer: str, env: str | None = None) -> str:
        return f"{self.root.rstrip('/')}/{env or self.env}/{layer}"

    def table_name(self, layer: str, table: str, env: str | None = None) -> str:
        return f"{self.database(layer, env)}.{table}"

    def table_path(self, layer: str, table: str, env: str | None = None) -> str:
        return f"{self.location(layer, env)}/{table}"

    def source_env(self) -> str:
        """Environment that sources are read from: dev for dev, else prod."""
        return "dev" if self.env == "dev" else "prod"

    def create(self, layers=LAYERS, env: str | None = None) -> None:
        for layer in layers:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database(layer, env)} LOCATION '{self.location(layer, env)}'"
            )

    def drop(self, layer: str, env: str | None = None) -> None:
        """Drop a layer and every table and view in it (external data stays)."""
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database(layer, env)} CASCADE")

    def read(self, layer: str, table: str, env: str | None = None) -> DataFrame:
        return self.spark.table(self.table_name(layer, table, env))

    def read_source(self, layer: str, table: str) -> DataFrame:
        """Read a source table through the routing rule (dev reads dev, else prod)."""
        return self.read(layer, table, self.source_env())

    def save(self, layer: str, table: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Replace a managed table with ``df``; returns its row count.

        ``df`` must not read the table it replaces.
        """
        name = self.table_name(layer, table)
        writer = df.write.mode("overwrite").format("parquet").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(name)
        return self.spark.table(name).count()

    def register_external(self, layer: str, table: str, path: str, partitioned: bool = False) -> None:
        """Register (or re-point) an external Parquet table over ``path``."""
        name = self.table_name(layer, table)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
        if partitioned:
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def publish_view(self, layer: str, view: str, sql: str) -> str:
        """Create or replace a view; the SQL is resolved on every read, so the
        view always reflects the current upstream tables."""
        name = self.table_name(layer, view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
        return name


def _objects(spark: SparkSession, database: str) -> dict[str, str]:
    """Names in ``database`` and their kind: ``table``, ``external`` or ``view``."""
    kinds = {"VIEW": "view", "EXTERNAL": "external"}
    return {t.name: kinds.get(t.tableType, "table") for t in spark.catalog.listTables(database) if not t.isTemporary}


def _details(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}


def _drop(spark: SparkSession, database: str, objects: dict[str, str]) -> None:
    for name, kind in objects.items():
        spark.sql(f"DROP {'VIEW' if kind == 'view' else 'TABLE'} IF EXISTS {database}.{name}")


def _copy_table(spark: SparkSession, source: str, target: str, kind: str) -> None:
    """Make ``target`` a table with the declared columns, format and partitions of
    ``source``: over the same folder if that is external, else over a copy of its rows."""
    details = _details(spark, source)
    location = f" LOCATION '{details['Location']}'" if kind == "external" else ""
    spark.sql(f"CREATE TABLE {target} LIKE {source}{location}")
    parts = [c.name for c in spark.catalog.listColumns(source) if c.isPartition]
    if kind == "table" and details["Provider"].lower() != "parquet":
        spark.table(source).write.insertInto(target)
    elif kind == "table" and not spark.table(source).isEmpty():
        # the files may hold more than the declared columns, as those of staging do
        writer = spark.read.parquet(details["Location"]).write.mode("append").option("compression", "zstd")
        (writer.partitionBy(*parts) if parts else writer).parquet(_details(spark, target)["Location"])
    if parts:
        spark.catalog.recoverPartitions(target)
    spark.catalog.refreshTable(target)


def _row_counts(spark: SparkSession, names: list[str]) -> dict[str, int]:
    """Rows of each table or view, counted in one job."""
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("name"), "n") for n in names]
    return {r["name"]: r["n"] for r in reduce(DataFrame.unionByName, counts).collect()} if counts else {}


def clone_layer(spark: SparkSession, source_db: str, target_db: str, target_location: str) -> DataFrame:
    """Make ``target_db`` an independent copy of every table in ``source_db``.

    Everything in the target goes first. Managed tables are copied with a
    distributed read and write (with their partitioning), so later writes to
    either side leave the other unchanged. External tables are re-registered
    over the same folders. Returns ``table_name, source_rows, copied_rows``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target_db} LOCATION '{target_location}'")
    _drop(spark, target_db, _objects(spark, target_db))
    tables = {name: kind for name, kind in _objects(spark, source_db).items() if kind != "view"}
    for name, kind in tables.items():
        _copy_table(spark, f"{source_db}.{name}", f"{target_db}.{name}", kind)
    rows = _row_counts(spark, [f"{db}.{name}" for name in tables for db in (source_db, target_db)])
    report = [(name, rows[f"{source_db}.{name}"], rows[f"{target_db}.{name}"]) for name in tables]
    return spark.createDataFrame(report, "table_name string, source_rows bigint, copied_rows bigint")


def refresh_environment(source: Layers, target: Layers) -> DataFrame:
    """Replace all layers of ``target`` by an independent copy of ``source``'s.

    Tables are copied as in :func:`clone_layer`. Views are made anew over the
    target's own tables, after all of these are there. Returns one row per
    object: ``layer, object_name, kind, prod_rows, dev_rows``, with the rows of
    ``source`` and of ``target``.
    """
    spark = source.spark
    target.create()
    objects = {layer: _objects(spark, source.database(layer)) for layer in LAYERS}
    for layer in LAYERS:
        clone_layer(spark, source.database(layer), target.database(layer), target.location(layer))
    for layer, found in objects.items():
        for name in (n for n, kind in found.items() if kind == "view"):
            text = _details(spark, source.table_name(layer, name))["View Text"]
            for other in LAYERS:
                text = re.sub(rf"(?<![\w.`])`?{source.database(other)}`?\.", f"{target.database(other)}.", text)
            target.publish_view(layer, name, text)
    named = [(layer, name, kind) for layer, found in objects.items() for name, kind in found.items()]
    rows = _row_counts(spark, [env.table_name(layer, name) for layer, name, _ in named for env in (source, target)])
    report = [(layer, name, kind, rows[source.table_name(layer, name)], rows[target.table_name(layer, name)]) for layer, name, kind in named]
    return spark.createDataFrame(report, "layer string, object_name string, kind string, prod_rows bigint, dev_rows bigint")


def table_catalog(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of every table in ``database``, with its row count.

    Columns come from each table's schema (position, SQL type name, nullable);
    the row counts of all tables are computed in a single job.
    """
    tables = [t.name for t in spark.catalog.listTables(database) if t.tableType != "VIEW" and not t.isTemporary]
    columns = []
    for name in tables:
        for i, f in enumerate(spark.table(f"{database}.{name}").schema.fields, start=1):
            columns.append((name, f.name, i, f.dataType.simpleString().lower(), f.nullable))
    meta = spark.createDataFrame(
        columns, "table_name string, column_name string, position int, data_type string, nullable boolean"
    )
    if not tables:
        return meta.withColumn("row_count", F.lit(None).cast("bigint"))
    counts = None
    for name in tables:
        c = spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return meta.join(F.broadcast(counts), "table_name", "left")
