"""Intermediate tables in the folder that all executors share.

Writing a table cuts lineage: a lost executor costs a re-read, not a re-run
of everything before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints.  A local session without one
    uses its warehouse folder; on a cluster that is an error."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


class Workspace:
    """Tables of one run, in a new folder of their own."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
        self.saved: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back."""
        path = self.saved[name] = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this workspace wrote and nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.saved.pop(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
