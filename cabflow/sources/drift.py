"""Trip files whose columns changed over the years.

Executors read each file's own schema. Files that share one are then read
together and brought to the wanted columns by name, so a table over the whole
archive takes one scan for each schema there ever was, not one for each file.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, IntegralType, StructType

from cabflow.sources.objects import Store

_FIELDS = pa.list_(pa.struct([("name", pa.string()), ("type", pa.string())]))
FILE_SCHEMA = "{key} string, readable boolean, fields array<struct<name:string,type:string>>"


def _fields(source) -> list[dict[str, str]] | None:
    """Column names and Spark types of a Parquet file; None if it isn't one."""
    try:
        schema = pq.read_schema(source)
    except (pa.ArrowInvalid, OSError):
        return None
    return [{"name": f.name, "type": from_arrow_type(f.type, prefer_timestamp_ntz=True).simpleString().lower()} for f in schema]


def _described(keys: pa.Array, found: list, name: str) -> pa.RecordBatch:
    readable = pa.array([f is not None for f in found], pa.bool_())
    return pa.RecordBatch.from_arrays([keys, readable, pa.array(found, _FIELDS)], names=[name, "readable", "fields"])


def schemas_of_contents(bodies: DataFrame) -> DataFrame:
    """``source_uri``, ``readable`` and ``fields`` of files given by their ``content``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _described(batch.column(0), [_fields(pa.BufferReader(c.as_buffer())) for c in batch.column(1)], "source_uri")

    return bodies.select("source_uri", "content").mapInArrow(read, FILE_SCHEMA.format(key="source_uri"))


def schemas_of_objects(objects: DataFrame, root: str) -> DataFrame:
    """``object_key``, ``readable`` and ``fields`` of stored files; only their footers are read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = Store(root)
        for batch in batches:
            found = []
            for key in batch.column(0).to_pylist():
                with store.files.open_input_file(f"{store.base}/{key}") as file:
                    found.append(_fields(file))
            yield _described(batch.column(0), found, "object_key")

    return objects.select("object_key").mapInArrow(read, FILE_SCHEMA.format(key="object_key"))


def converted(value: Column, name: str, source: str, target: DataType) -> Column:
    """``value`` of the Spark type ``source`` as ``target``; fails the job where that would lose it."""
    if source == target.simpleString():
        return value
    cast = value.try_cast(target)
    lost = value.isNotNull() & cast.isNull()
    if isinstance(target, IntegralType) and source in ("double", "float"):
        lost = lost | (cast.cast("double") != value.cast("double"))
    message = F.concat(F.lit(f"{name} can't be read as {target.simpleString()}: "), value.cast("string"))
    return F.when(lost, F.raise_error(message).cast(target)).otherwise(cast)


def read_by_name(spark: SparkSession, files: DataFrame, root: str, wanted: StructType) -> DataFrame:
    """Rows of all readable ``files`` (see :func:`schemas_of_objects`) as one table.

    Columns match by name without case; absent ones are NULL, others are left
    out. A value that ``wanted`` can't hold fails the job. The driver holds the
    names of the files, as it does for any scan.
    """
    groups: dict[tuple, list[str]] = defaultdict(list)
    for row in files.where("readable").select("object_key", "fields").collect():
        groups[tuple((f["name"], f["type"]) for f in row["fields"])].append(f"{root.rstrip('/')}/{row['object_key']}")
    parts = []
    for fields, paths in groups.items():
        there = {name.lower(): (name, kind) for name, kind in fields}
        columns = []
        for field in wanted:
            name, kind = there.get(field.name.lower(), (None, None))
            value = F.lit(None).cast(field.dataType) if name is None else converted(F.col(f"`{name}`"), field.name, kind, field.dataType)
            columns.append(value.alias(field.name))
        parts.append(spark.read.parquet(*sorted(paths)).select(*columns))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], wanted)


def schema_drift(files: DataFrame, expected: StructType, key: str = "source_uri") -> DataFrame:
    """One row for each column in which a file differs from the ``expected`` ones.

    ``change`` is ``added``, ``removed`` or ``retyped``; names compare without
    case and column order doesn't matter. A file that isn't readable gives one
    row, ``unreadable``, without a column.
    """
    bronze = F.map_from_entries(F.array(*[F.struct(F.lit(f.name.lower()), F.lit(f.dataType.simpleString().lower())) for f in expected]))
    own = F.map_from_entries(F.transform("fields", lambda f: F.struct(F.lower(f["name"]), f["type"])))
    maps = files.where("readable").select(key, bronze.alias("bronze"), own.alias("own"))
    names = maps.select("*", F.explode(F.array_union(F.map_keys("bronze"), F.map_keys("own"))).alias("column_name"))
    types = names.select(key, "column_name", F.col("bronze")[F.col("column_name")].alias("bronze_type"), F.col("own")[F.col("column_name")].alias("file_type"))
    change = F.when(F.col("bronze_type").isNull(), "added").when(F.col("file_type").isNull(), "removed").otherwise("retyped")
    different = types.where(~F.col("bronze_type").eqNullSafe(F.col("file_type"))).select(key, "column_name", change.alias("change"), "bronze_type", "file_type")
    nothing = F.lit(None).cast("string")
    unreadable = files.where("NOT readable").select(
        key, nothing.alias("column_name"), F.lit("unreadable").alias("change"), nothing.alias("bronze_type"), nothing.alias("file_type")
    )
    return different.unionByName(unreadable)
