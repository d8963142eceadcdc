"""The shot feed: one row per field-goal attempt, the largest table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe.functions.ids import normalize_game_id
from oddsframe.sources.schemas import SHOT_LOG
from oddsframe.sources.tables import read_optional

STAGED_SHOT_COLUMNS = ["game_id", "game_date", "team_id", "player_id", "period", "shot_type",
                       "shot_made", "shot_distance", "loc_x", "loc_y"]


def read_shot_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw shot feed; an absent feed reads as an empty table."""
    return read_optional(spark, path, SHOT_LOG, fmt)


def distinct_shots(raw: DataFrame) -> DataFrame:
    """Drop repeated deliveries of the same shot.

    The feed guarantees that rows equal in (GAME_ID, GAME_EVENT_ID) are
    copies, so that narrow key identifies a shot: the shuffle hashes two
    columns, spreads evenly even when one game is hot, and the scan reads
    only the columns used downstream."""
    return raw.dropDuplicates(["GAME_ID", "GAME_EVENT_ID"])


def clean_shots(raw: DataFrame) -> DataFrame:
    """Typed shots with game, team and player present; no date filter and
    exact repeats stay.  Player '0' (no player recorded) is kept."""
    return raw.filter(
        F.col("GAME_ID").isNotNull() & F.col("TEAM_ID").isNotNull() & F.col("PLAYER_ID").isNotNull()
    ).select(
        normalize_game_id("GAME_ID").alias("game_id"),
        F.try_to_date(F.col("GAME_DATE"), "yyyyMMdd").alias("game_date"),
        F.col("TEAM_ID").alias("team_id"),
        F.col("PLAYER_ID").alias("player_id"),
        F.col("PERIOD").cast("int").alias("period"),
        F.col("SHOT_TYPE").alias("shot_type"),
        F.col("SHOT_MADE").cast("boolean").alias("shot_made"),
        F.col("SHOT_DISTANCE").cast("double").alias("shot_distance"),
        F.col("LOC_X").cast("double").alias("loc_x"),
        F.col("LOC_Y").cast("double").alias("loc_y"),
    )
