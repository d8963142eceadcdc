"""Expected-value pricing of requests read as a stream.

Validation and pricing are row-wise expressions, so the same operators
serve the batch table and the stream.  Each micro-batch writes its priced
rows and its rejects (with their reason) to folders named by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsframe.operators import requests as rq
from oddsframe.sources.schemas import BET_REQUESTS


def read_request_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BET_REQUESTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def price_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    validated = rq.validate_requests(batch).cache()
    try:
        rq.price_ev_requests(validated).write.mode("overwrite").parquet(
            f"{target}/priced/batch_id={batch_id:020d}")
        rq.rejected(validated).write.mode("overwrite").parquet(
            f"{target}/rejects/batch_id={batch_id:020d}")
    finally:
        validated.unpersist()


def priced_table(spark: SparkSession, target: str) -> DataFrame:
    """Every priced request of the committed batches."""
    return spark.read.parquet(f"{target}/priced").select(*rq.PRICED_COLUMNS)


def run_ev_pricing(spark: SparkSession, folder: str, target: str, checkpoint: str,
                   file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Price every request available now, then return all priced rows.
    Re-running resumes from the checkpoint without repeating requests."""
    stream = read_request_stream(spark, folder, file_glob, max_files)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: price_batch(df, batch_id, target))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return priced_table(spark, target)


def score_batch(batch: DataFrame, batch_id: int, target: str, models: dict) -> None:
    """Score and price one micro-batch of scoring requests with the market
    models; invalid scoring requests go to the reject folder."""
    from oddsframe.plans.stream_jobs import score_requests

    validated = rq.validate_requests(batch).cache()
    try:
        score_requests(validated, models).write.mode("overwrite").parquet(
            f"{target}/scored/batch_id={batch_id:020d}")
        rq.rejected(validated.filter(validated.endpoint == "predict_ev")).write.mode("overwrite").parquet(
            f"{target}/rejects/batch_id={batch_id:020d}")
    finally:
        validated.unpersist()


def run_request_scoring(spark: SparkSession, folder: str, target: str, checkpoint: str, models: dict,
                        file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Score every scoring request available now with the market models,
    then return all scored rows; restarts resume from the checkpoint."""
    stream = read_request_stream(spark, folder, file_glob, max_files)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: score_batch(df, batch_id, target, models))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(f"{target}/scored").drop("batch_id")
