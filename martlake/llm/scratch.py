"""Intermediate tables of one run, written to the cluster's shared folder.

A written table cuts the lineage of a long job: an executor lost later costs
the rereading of a file, not the recomputation of everything before it. Spark
also knows the exact size of a written table when it plans the next join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.session import configure, free_shuffle_files, new_run_root


class Scratch:
    """Tables below a fresh folder that only this run knows."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = configure(spark)
        self.root = new_run_root(spark, name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read back from storage."""
        df.write.parquet(f"{self.root}/{name}")
        return self.read(name, df)

    def read(self, name: str, like: DataFrame) -> DataFrame:
        return self.spark.read.schema(like.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote and no longer reads."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def release(self) -> None:
        """Free the disks of shuffle files that finished steps left."""
        free_shuffle_files(self.spark)
