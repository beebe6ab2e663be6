"""Where jobs keep their files.

Tables written by a job and checkpoints that cut long lineages live under the
shared folder the cluster names in ``spark.checkpoint.dir``. The setting is
read from the session; nothing here invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir`` (a folder every executor can reach)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint`` write under :func:`shared_dir`; returns that folder."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/cabflow/{name}-{uuid.uuid4().hex[:12]}"


# Settings we run with on large clusters. The library never changes a
# session's settings itself; whoever builds the session applies these.
LARGE_CLUSTER_CONF = {
    # re-plan at run time: coalesce small shuffle partitions, split skewed ones
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # an upper bound on shuffle partitions; adaptive execution coalesces them
    "spark.sql.shuffle.partitions": "8000",
    # read splits of a size that keeps a task's working set in memory
    "spark.sql.files.maxPartitionBytes": "256m",
    # let the optimiser broadcast only truly small sides on its own
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}
