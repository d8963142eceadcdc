"""Reading feeds from a folder of tables and writing staged tables."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from oddsframe.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of one feed stored as Parquet in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed with its declared schema (no inference)."""
    return spark.read.schema(schemas.FEEDS[name]).parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter under which a feed can be read as a stream: the
    feed's own folder of part files or, if it is a single file, the data folder
    with a filter on its name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(data_dir, name), None
    return data_dir, f"{name}.parquet"


def read_optional(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """Read a table that may be absent: a missing path gives an empty table
    of the schema instead of failing."""
    try:
        return spark.read.schema(schema).options(**options).format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", fmt: str = "parquet",
                replace_all: bool = True) -> DataFrame:
    """Write a table and return it read back from storage.

    Reading back cuts the lineage, so later steps start from the stored
    table instead of recomputing the plan that built it.  A partitioned
    write replaces the whole table by default; ``replace_all=False``
    replaces only the partitions present in ``df``.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static" if replace_all else "dynamic")
    writer.save(path)
    back = df.sparkSession.read.schema(df.schema).format(fmt).load(path)
    return back.select(*df.columns)


def replace_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON file beside ``path`` and rename it over the old one, so
    readers see the old note or the new one."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    target = hadoop.Path(path)
    files = target.getFileSystem(conf)
    target = files.makeQualified(target)
    fresh = hadoop.Path(f"{target}.{uuid.uuid4().hex}")
    stream = files.create(fresh)
    stream.write(bytearray(json.dumps(note).encode()))
    stream.close()
    how = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    how[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), conf).rename(fresh, target, how)


def read_note(spark: SparkSession, path: str) -> dict | None:
    """The note last written to ``path``; None if there is none."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return None
    return json.loads(spark.read.text(path, wholetext=True).first()[0])


# Every text survives these settings: quotes are doubled, spaces and line breaks kept.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "quoteAll": True, "multiLine": True, "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}

# Texts with line breaks keep Spark from splitting a CSV file, so one task reads all of it.
ROWS_PER_CSV_FILE = 200_000


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a CSV folder with a header row; returns it as read back, all text."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_CSV_FILE).csv(path)
    return df.sparkSession.read.options(**CSV_OPTIONS).csv(path)


def first_existing(spark: SparkSession, paths: list[str]) -> str:
    """The first path that exists; none is an error."""
    for path in paths:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
            return path
    raise FileNotFoundError(f"none of these exists: {', '.join(paths)}")
