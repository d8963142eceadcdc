"""Hourly prices per game and team, kept from the stream of placed bets.

Bets count once by their id however often and late they arrive, so the state
holds every id seen; on a cluster choose the RocksDB state store, which keeps
it on disk.  The first and last price are picked by time of placement, not of
arrival, so the result does not depend on how the stream was cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe.functions.ids import normalize_game_id
from oddsframe.functions.odds import implied_probability
from oddsframe.sources.schemas import WAGERS
from oddsframe.streaming.versions import latest_version, version_path

LIVE_COLUMNS = ["game_id", "team", "hour_start", "bets", "first_odds", "last_odds", "low_prob", "high_prob", "prob_change"]


def hourly_odds(bets: DataFrame) -> DataFrame:
    """Number of bets and opening, closing, lowest and highest price per game,
    team and clock hour (UTC), of a table or a stream of bets."""
    priced = bets.filter(F.col("moneyline").isNotNull()).dropDuplicates(["bet_id"])
    placed = F.struct("placed_at", "bet_id")
    hours = priced.groupBy(normalize_game_id("game_id").alias("game_id"), "team", F.window("placed_at", "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("bets"),
        F.min_by("moneyline", placed).alias("first_odds"), F.max_by("moneyline", placed).alias("last_odds"),
        F.min(implied_probability("moneyline")).alias("low_prob"), F.max(implied_probability("moneyline")).alias("high_prob"))
    change = implied_probability("last_odds") - implied_probability("first_odds")
    return hours.withColumns({"hour_start": F.col("hour.start"), "prob_change": change}).select(*LIVE_COLUMNS)


def run_live_odds(spark: SparkSession, folder: str, target: str, checkpoint: str,
                  file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Process every file of bets available now, then return the table.
    Running again resumes from the checkpoint."""
    reader = spark.readStream.schema(WAGERS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (hourly_odds(reader.parquet(folder)).writeStream
             .outputMode("complete")
             .foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(version_path(target, batch_id)))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return latest_version(spark, target, hourly_odds(spark.createDataFrame([], WAGERS)))
