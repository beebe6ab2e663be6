"""The zone history kept current as revisions of the zone file land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabflow.operators import scd2
from cabflow.operators.tables import ParquetTable
from cabflow.plans import zones
from cabflow.streaming.arrivals import run_to_end


class ZoneHistoryStream:
    """Applies each landed revision to the stored history.

    A file holds whole revisions, told apart by ``revised_at``. Several that wait
    are applied one after the other, so a value that lasted for one revision
    keeps its version. A revision that isn't newer than the history's latest
    change is passed over: delivered twice, or replayed after a stop, it changes
    nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.history = ParquetTable(spark, path)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.history.exists():
            self.history.replace(scd2.apply_runs(self.history.read(), batch, zones.ZONE_KEY, zones.ZONE_CHECK_COLS))
        else:
            self.history.overwrite(zones.snapshot_zone_history(batch))

    def run(self, landing_glob: str, checkpoint: str, schema: StructType, max_files_per_trigger: int = 1) -> None:
        """Apply every revision not yet in the checkpoint, then stop."""
        files = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_glob)
        run_to_end(files, self.apply, checkpoint)

    def result(self) -> DataFrame:
        return self.history.read()
