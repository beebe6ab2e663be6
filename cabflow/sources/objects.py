"""Whole objects in shared storage, written and read by executors.

Any filesystem that Arrow opens works as a store: a mounted folder, HDFS or an
object store. An object is written under a name that readers ignore and renamed
when it is complete, so its own name never holds a part of it.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

WRITTEN = "object_key string, error string"


class Store:
    """Objects below the folder ``root``, an address or a plain path."""

    def __init__(self, root: str):
        if root.startswith("file:"):
            root = "/" + root.removeprefix("file:").lstrip("/")
        self.files, base = fs.FileSystem.from_uri(root)
        self.base = base.rstrip("/")

    def _path(self, key: str) -> str:
        return f"{self.base}/{key}"

    def exists(self, key: str) -> bool:
        return self.files.get_file_info(self._path(key)).type != fs.FileType.NotFound

    def put(self, key: str, blocks: Iterable[bytes]) -> int:
        """Write an object, in place of one with this key; returns its length.

        If ``blocks`` raises, nothing changes under ``key``.
        """
        folder, name = posixpath.split(self._path(key))
        unfinished = f"{folder}/_{name}.partial-{uuid.uuid4().hex}"
        self.files.create_dir(folder, recursive=True)
        size = 0
        try:
            with self.files.open_output_stream(unfinished) as out:
                for block in blocks:
                    out.write(block)
                    size += len(block)
        except BaseException:
            self.files.delete_file(unfinished)
            raise
        self.files.move(unfinished, self._path(key))
        return size


LISTED = "object_key string, size_bytes bigint, landed_at timestamp_ntz"


def listing(spark: SparkSession, root: str) -> DataFrame:
    """``object_key``, ``size_bytes`` and ``landed_at`` (UTC) of every object below
    ``root``, empty ones included, from one listing; no content is read. Names
    that readers ignore are left out. An absent folder is empty."""
    store = Store(root)
    found = store.files.get_file_info(fs.FileSelector(store.base, allow_not_found=True, recursive=True))
    start = len(store.base) + 1
    rows = [
        (f.path[start:], f.size, f.mtime.astimezone(UTC).replace(tzinfo=None))
        for f in found
        if f.is_file and not f.base_name.startswith(("_", "."))
    ]
    return spark.createDataFrame(rows, LISTED)


def write_objects(contents: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` under its ``object_key`` on the executors.

    Returns ``object_key`` and ``error`` (NULL: written). The result is lazy and
    writing is its side effect: store it once. A repeated task writes the same
    bytes again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = Store(root)
        for batch in batches:
            errors = []
            for key, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                try:
                    store.put(key, [content.as_buffer()])
                    errors.append(None)
                except OSError as failure:
                    errors.append(f"{type(failure).__name__}: {failure}")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(errors, pa.string())], names=["object_key", "error"])

    return contents.select("object_key", "content").mapInArrow(write, WRITTEN)
