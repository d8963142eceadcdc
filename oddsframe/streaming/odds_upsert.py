"""Current lines from the odds feed read as a stream.

Each micro-batch merges its deliveries into the latest version of the table
and writes the next one under ``current/batch_id=N``.  The row with the
greatest ``ingested_at`` wins per (game_id, side), so a late row never
overwrites a newer one, exact repeats change nothing, and the result does not
depend on how the feed was cut into batches.  A batch that runs again after a
failure starts from the version before it, and a reader sees only one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsframe.sources.odds import clean_odds, current_odds
from oddsframe.sources.schemas import ODDS_LINES
from oddsframe.streaming.versions import latest_version, version_path, versions

CURRENT_COLUMNS = ["game_id", "side", "game_date", "season", "team", "opp_team", "pinnacle_ml",
                   "average_line_ml", "pinnacle_line_spread", "pinnacle_odds_spread",
                   "average_line_spread", "average_odds_spread", "pinnacle_line_ou", "pinnacle_odds_ou",
                   "average_line_ou", "average_odds_ou", "percent_bet_ml", "percent_bet_spread",
                   "percent_bet_ou", "pts", "total", "feed", "ingested_at"]


def read_odds_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """The odds feed as a file stream with the declared schema."""
    reader = spark.readStream.schema(ODDS_LINES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def merge_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Write the table as it is after this micro-batch."""
    spark = batch.sparkSession
    latest = current_odds(clean_odds(batch, None, None))
    earlier = [v for v in versions(spark, target) if v < batch_id]
    if earlier:
        latest = current_odds(latest.unionByName(spark.read.parquet(version_path(target, earlier[-1]))))
    latest.write.mode("overwrite").parquet(version_path(target, batch_id))


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """The current row per (game_id, side) after the last committed batch."""
    empty = current_odds(clean_odds(spark.createDataFrame([], ODDS_LINES), None, None))
    return latest_version(spark, target, empty).select(*CURRENT_COLUMNS)


def run_odds_upsert(spark: SparkSession, folder: str, target: str, checkpoint: str,
                    file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Process every odds file available now into the target, then return
    the current table.  Re-running resumes from the checkpoint."""
    stream = read_odds_stream(spark, folder, file_glob, max_files)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, target))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return current_table(spark, target)
