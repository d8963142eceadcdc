"""Tables that a stream rewrites: one complete version per micro-batch.

A batch that runs again after a failure replaces its own version, and a reader
sees only the last complete one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def versions(spark: SparkSession, target: str) -> list[int]:
    """Batches whose version of the table is complete, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/current")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    done = [f.getPath() for f in files.listStatus(path)
            if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f.getPath(), "_SUCCESS"))]
    return sorted(int(p.getName().split("=")[1]) for p in done)


def version_path(target: str, batch_id: int) -> str:
    return f"{target}/current/batch_id={batch_id:020d}"


def latest_version(spark: SparkSession, target: str, empty: DataFrame) -> DataFrame:
    """The table after the last committed batch; ``empty`` if there was none yet."""
    done = versions(spark, target)
    return spark.read.parquet(version_path(target, done[-1])) if done else empty
