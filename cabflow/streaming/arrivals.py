"""Reading landed raw trip files as a stream of arrivals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabflow.operators.tables import SchemaChangeError, schema_diff


def trip_file_stream(
    spark: SparkSession, landing_glob: str, schema: StructType, max_files_per_trigger: int = 1
) -> DataFrame:
    """Raw trip rows of newly landed files, oldest file first.

    The file source processes new files in modification-time order and
    records them in the checkpoint, so a restarted query neither skips nor
    re-reads a file.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_glob)
    )


def check_batch_files(spark: SparkSession, batch: DataFrame, expected: StructType) -> None:
    """Fail the micro-batch when any of its files' columns differ from ``expected``.

    Each file's footer is checked on its own: a schema inferred from several
    files at once would look at one of them only, or hide a column one file
    dropped. A micro-batch holds at most ``maxFilesPerTrigger`` files, so
    this is a handful of footer reads. Raising before anything is written
    leaves every target table unchanged, and the files stay unprocessed.
    """
    for path in batch.inputFiles():
        diff = schema_diff(expected, spark.read.parquet(path).schema)
        if diff:
            raise SchemaChangeError(f"landed file {path} changed columns: {diff}")


def run_to_end(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Apply every file not yet in the checkpoint in micro-batches, then stop."""
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
