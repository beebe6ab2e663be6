"""Parquet tables with overwrite, upsert and a schema-change guard.

Plain Parquet has no ``MERGE``, and Spark refuses to overwrite a path it is
reading from. A change to a stored table therefore works in two steps:

1. the new rows of the *touched partitions only* (target rows whose key is not
   in the batch, plus the batch) are written to a change folder beside the table;
2. the change folder is read back and written over the table with dynamic
   partition overwrite, which replaces just those partitions.

A stop during step 1 leaves the table as it was. A stop during step 2 may leave
partitions half replaced, but the finished change folder still holds all their
rows: the next write, or :meth:`ParquetTable.exists`, repeats step 2 first.

When the partition value is a function of the key (staging partitions by the
pickup month and the key holds the pickup time), a row never moves between
partitions and untouched partitions are never read or rewritten, so the cost
of a load grows with the batch, not with the table. Reapplying a batch gives
the same table. The job assumes a single writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabflow.operators.latest import latest_per_key
from cabflow.sources.files import SharedFolder


class SchemaChangeError(RuntimeError):
    """A batch's columns differ from the table's and the policy is ``fail``."""


def schema_diff(target: StructType, batch: StructType) -> list[tuple[str, str | None, str | None, str]]:
    """Columns that are added, removed or retyped, comparing names without case.

    Returns ``(column_name, target_type, batch_type, change)`` tuples, with type
    names in Spark SQL form (``bigint``, ``decimal(16,2)``) and None where a
    side lacks the column. Table columns come first, in table order.
    """
    t = {f.name.lower(): f for f in target.fields}
    b = {f.name.lower(): f for f in batch.fields}
    out = []
    for low, f in t.items():
        if low not in b:
            out.append((f.name, f.dataType.simpleString(), None, "removed"))
        elif b[low].dataType.simpleString() != f.dataType.simpleString():
            out.append((f.name, f.dataType.simpleString(), b[low].dataType.simpleString(), "retyped"))
    for low, f in b.items():
        if low not in t:
            out.append((f.name, None, f.dataType.simpleString(), "added"))
    return out


def schema_diff_frame(spark: SparkSession, target: StructType, batch: StructType) -> DataFrame:
    """``schema_diff`` as a DataFrame (column_name, target_type, batch_type, change)."""
    schema = "column_name string, target_type string, batch_type string, change string"
    return spark.createDataFrame(schema_diff(target, batch), schema)


def conform(batch: DataFrame, target: StructType) -> DataFrame:
    """The batch cut to the table's columns and types; absent columns are NULL."""
    lowered = {c.lower(): c for c in batch.columns}
    cols = []
    for f in target.fields:
        src = lowered.get(f.name.lower())
        value = F.col(src) if src is not None else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def guard_schema(target: StructType, batch: DataFrame, policy: str = "fail") -> DataFrame:
    """Apply an ``on_schema_change`` policy before a write.

    ``fail`` raises :class:`SchemaChangeError` when any column differs;
    ``ignore`` keeps the table's columns, filling absent ones with NULL.
    Nothing has been written when this raises.
    """
    diff = schema_diff(target, batch.schema)
    if policy == "fail":
        if diff:
            raise SchemaChangeError(f"batch columns differ from the table: {diff}")
        return batch.select(*[f.name for f in target.fields])
    if policy == "ignore":
        return conform(batch, target)
    raise ValueError(f"unknown schema change policy: {policy}")


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two small tables hold the same rows, repeats included."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@dataclass
class ParquetTable:
    """A Parquet folder used as a table, optionally partitioned by a derived column.

    ``partition_col`` is stored as a folder level; when ``partition_of`` is
    given it is computed from the rows on write and dropped again on read, so
    the table's visible columns are exactly the rows' columns. ``hidden`` names
    columns that are stored but not read: what :meth:`upsert` needs to rank a
    stored row against a later version. With ``name``, the folder is a table of
    the catalog too, and each write registers the partitions it made.
    """

    spark: SparkSession
    path: str
    partition_col: str | None = None
    partition_of: Callable[[DataFrame], Column] | None = None
    key_fixes_partition: bool = True
    hidden: tuple[str, ...] = ()
    name: str | None = None

    # -- reading -----------------------------------------------------------

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def exists(self) -> bool:
        """Whether the table is there; for its writer, as it finishes a write that was cut off."""
        self.recover()
        return self._present()

    def _present(self) -> bool:
        """Whether a write of the table has ended (it then leaves a marker)."""
        return SharedFolder(self.spark, self.path).holds("_SUCCESS")

    def read(self, hidden: bool = False) -> DataFrame:
        df = self._stored().drop(*(() if hidden else self.hidden))
        if self.partition_col and self.partition_of is not None:
            df = df.drop(self.partition_col)
        return df

    def read_partitions(self, values: Sequence, hidden: bool = False) -> DataFrame:
        """Rows of the partitions with these values (None: the null partition)."""
        df = self._stored().drop(*(() if hidden else self.hidden)).where(self._holding(values))
        return df.drop(self.partition_col) if self.partition_of is not None else df

    def _holding(self, values: Sequence) -> Column:
        present = [v for v in values if v is not None]
        found = F.col(self.partition_col).isin(present) if present else F.lit(False)
        return F.when(F.col(self.partition_col).isNull(), F.lit(len(present) < len(values))).otherwise(found)

    def partitions_of(self, batch: DataFrame) -> list:
        """Partition values of a batch's rows: one for each folder that a load rewrites."""
        return [r[0] for r in batch.select(self.partition_of(batch).alias("value")).distinct().collect()]

    def schema(self) -> StructType:
        return self.read().schema

    # -- writing -----------------------------------------------------------

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if self.partition_col and self.partition_of is not None:
            return df.withColumn(self.partition_col, self.partition_of(df))
        return df

    def _writer(self, df: DataFrame):
        w = df.write.mode("overwrite").option("compression", "zstd")  # trip keys take half the room
        return w.partitionBy(self.partition_col) if self.partition_col else w

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rows range-partitioned by partition value, then by a row hash.

        Without this every write task would open one file per partition
        value it holds (tasks x months files). Range partitioning gives each
        task a contiguous run of partition values: small months share a
        task, a large month is split over several, and each task writes one
        file per value it holds. The hash is of the row itself, so a retried
        task gets exactly the same rows.
        """
        if not self.partition_col:
            return df
        others = [F.col(c) for c in df.columns if c != self.partition_col]
        return df.repartitionByRange(F.col(self.partition_col), F.xxhash64(*others))

    def overwrite(self, df: DataFrame, clustered: bool = False) -> None:
        """Replace the whole table with ``df`` (which must not read this table).

        Rows go straight to the table: until the write ends, the table counts
        as absent, so the next run writes it anew. With ``clustered``, each task of
        ``df`` holds few partition values already, so its rows aren't shuffled again.
        """
        full = self._with_partition(df)
        self._declare(full)
        self._writer(full if clustered else self._clustered(full)).option("partitionOverwriteMode", "static").parquet(self.path)
        self._register()

    def replace(self, df: DataFrame) -> None:
        """Replace the whole table with ``df``, which may read this table."""
        self.recover()
        self._change(self._with_partition(df), "whole")

    def replace_partitions(self, df: DataFrame, values: Sequence) -> None:
        """Replace the partitions with these values by the rows of ``df``, all of
        which lie in them and which may read this table.

        A partition that ends up without rows is dropped from the catalog's
        table; a table without a name is replaced as a whole then.
        """
        self.recover()
        if not self._present():
            self.overwrite(df)
            return
        full = self._with_partition(df)
        filled = {r[0] for r in full.select(self.partition_col).distinct().collect()}
        emptied = [v for v in values if v not in filled]
        if emptied and self.name is None:
            self._change(self._stored().where(~self._holding(values)).unionByName(full), "whole")
            return
        self._change(full, "partitions")
        for value in emptied:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({self.partition_col} = {'null' if value is None else value})")

    def add_values(self, values: DataFrame, key: str, columns: Sequence[str]) -> None:
        """Add ``columns`` to the table: for each row, those of its ``key`` in ``values``, else NULL.

        ``values`` holds a key at most once, with its partition value, and so does
        the table. One shuffle brings a key's two rows together and each task a few
        partitions to write.
        """
        self.recover()
        stored = self._stored()
        place = [self.partition_col, key]
        rows = stored.select(*place, F.struct(*[c for c in stored.columns if c not in place]).alias("row"))
        added = values.select(*place, F.struct(*columns).alias("added"))
        both = rows.unionByName(added, allowMissingColumns=True).repartitionByRange(*place)
        found = both.groupBy(*place).agg(F.max("row").alias("row"), F.max("added").alias("added")).where(F.col("row").isNotNull())
        wider = found.select(*place, "row.*", *[F.col("added")[c].alias(c) for c in columns])
        self._change(wider.select(*[c for c in stored.columns if c != self.partition_col], *columns, self.partition_col), "whole", clustered=True)

    def upsert(
        self, batch: DataFrame, key: str | Sequence[str], policy: str = "fail", order: Sequence[str] = (), partitions: Sequence | None = None
    ) -> None:
        """Replace rows whose key is in ``batch``, insert the rest, delete nothing.

        The first upsert creates the table. ``batch`` must hold one row per
        key. With ``order``, the greater of the stored row and the batch's row
        by these columns stays (see :func:`latest_per_key`), so it doesn't
        matter in which order batches come. On a schema difference under
        ``fail`` nothing is written. ``partitions`` are the batch's partition
        values, where the caller knows them (see :meth:`partitions_of`).
        """
        keys = [key] if isinstance(key, str) else list(key)
        self.recover()
        if not self._present():
            self.overwrite(batch)
            return
        target = self._stored()
        visible = target.drop(self.partition_col) if self.partition_col and self.partition_of is not None else target
        batch = guard_schema(visible.schema, batch, policy)
        if order and partitions is not None and self.key_fixes_partition:
            rows = target.where(self._holding(partitions)).unionByName(self._with_partition(batch))
            # one shuffle brings a key's rows together and each task a few partitions to write
            spread = rows.repartitionByRange(self.partition_col, *keys)
            self._change(latest_per_key(spread, [*keys, self.partition_col], order), "partitions", clustered=True)
            return
        # the batch is read for its partition values and again for the merge;
        # keep it for the length of the upsert (recomputed if an executor is lost)
        staged_batch = self._with_partition(batch).persist()
        try:
            if self.partition_col and self.key_fixes_partition:
                # a literal filter: the scan prunes other partitions before it lists their files
                target = target.where(self._holding([r[0] for r in staged_batch.select(self.partition_col).distinct().collect()]))
            if order:
                merged = latest_per_key(target.unionByName(staged_batch), keys, order)
            else:
                merged = target.join(staged_batch.select(*keys), keys, "left_anti").unionByName(staged_batch)
            self._change(merged, "partitions" if self.key_fixes_partition else "whole")
        finally:
            staged_batch.unpersist()

    # -- changes that survive a stop -----------------------------------------

    def _changes(self) -> SharedFolder:
        return SharedFolder(self.spark, self.path.rstrip("/") + "__changes")

    def _change(self, rows: DataFrame, scope: str, clustered: bool = False) -> None:
        """Write ``rows`` to a change folder, then copy them over the table."""
        changes = self._changes()
        change = f"{scope}-{uuid.uuid4().hex}"
        self._writer(rows if clustered else self._clustered(rows)).parquet(f"{changes.path}/{change}")
        self._apply(change, rows.schema)
        changes.delete_own(change)
        changes.delete_own(f"{change}.applied")

    def _apply(self, change: str, schema: StructType | None = None) -> None:
        changes = self._changes()
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            rows = reader.parquet(f"{changes.path}/{change}")
        except AnalysisException:  # a change without rows has no file to take a schema from
            rows = None
        if rows is not None:
            dynamic = self.partition_col and change.startswith("partitions-")
            self._copy(rows, "dynamic" if dynamic else "static")
        changes.mark(f"{change}.applied")
        self._register()

    def _copy(self, rows: DataFrame, mode: str) -> None:
        self._writer(rows).option("partitionOverwriteMode", mode).parquet(self.path)

    def recover(self) -> None:
        """Repeat the copy of a finished change that a stop kept from reaching the table."""
        changes = self._changes()
        names = set(changes.names())
        for change in sorted(n for n in names if not n.endswith(".applied") and f"{n}.applied" not in names):
            if SharedFolder(self.spark, f"{changes.path}/{change}").holds("_SUCCESS"):
                self._apply(change)

    # -- the catalog -----------------------------------------------------------

    def _declare(self, rows: DataFrame) -> None:
        """Create the catalog's table before its folder has files: a managed one, if it lies in its database."""
        if self.name is None or self.spark.catalog.tableExists(self.name):
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in self.hidden)
        parts = f" PARTITIONED BY (`{self.partition_col}`)" if self.partition_col else ""
        there = bool(SharedFolder(self.spark, self.path).names())
        location = f" LOCATION '{self.path}'" if there else ""
        self.spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet{parts}{location}")

    def _register(self) -> None:
        """Let the catalog's table show what the last write left in the folder."""
        if self.name is None:
            return
        if self.partition_col:
            self.spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.name)
