"""Session settings and the shared folder the warehouse writes to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed join
# partitions (product 100007 and store 101 are hot keys).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A task that sorts narrow rows needs about 16 times their shuffled size; at the default of 64 MB it would spill.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # A few million narrow rows of Parquet fill the default split; a task that sorts them would spill.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows of whole texts go to Python in batches; short ones keep its share of memory small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume; returns the same session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every table the warehouse writes and every checkpoint lives below it, so
    lost executors never take intermediate results with them. Only a session
    that runs in a single local process may go without the setting; it gets a
    temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="martlake-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def free_shuffle_files(spark: SparkSession) -> None:
    """Free the disks of shuffle files that finished steps left. Spark deletes them as soon as
    the driver has collected the steps' plans, which by itself may take half an hour."""
    spark.sparkContext._jvm.System.gc()


def new_run_root(spark: SparkSession, prefix: str = "martlake") -> str:
    """A fresh folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
