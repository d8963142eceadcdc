"""Session helpers: a tuned local session and the shared output folders.

Jobs that write tables or checkpoints use the folder the cluster names in
``spark.checkpoint.dir``; a local session without one uses its warehouse
folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, and Arrow for the few pandas steps.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, app: str = "oddsframe", **conf: str) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables: the cluster's checkpoint folder or, in
    a local session without one, the warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if root.startswith("file:"):
        root = root[len("file:"):]
        while root.startswith("//"):
            root = root[1:]
    return root.rstrip("/") + "/oddsframe"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one under the output root only
    when the session has none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    path = configured or output_root(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def dataset_tag(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different
    inputs never overwrite each other."""
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:8]
    safe = "".join(ch if ch.isalnum() else "_" for ch in base)
    return f"{safe}_{digest}"


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for one job's outputs over one input folder."""
    return "/".join([output_root(spark), dataset_tag(data_dir), *parts])


def ship_by_value(module) -> None:
    """Pickle a module's functions by value, so Python workers can run code
    from this package without it being installed on every executor."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
