"""Who is missing from a team's line-up, judged by its recent shots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The feed's player id of shots without a recorded player.
NO_PLAYER = "0"


def lineup_absences(shots: DataFrame, n: int = 10) -> DataFrame:
    """Per game and team: the share of the team's shots in its previous ``n``
    games by players who shoot in this one, and the busiest of the others.

    Shots shrink to one row per game with its players' counts before anything is
    ordered.  The window per team covers a schedule, and its frame ``n`` line-ups."""
    named = shots.filter((F.col("player_id") != NO_PLAYER) & F.col("game_date").isNotNull())
    players = named.groupBy("game_id", "team_id", "player_id").agg(
        F.count(F.lit(1)).alias("shots"), F.min("game_date").alias("game_date"))
    games = players.groupBy("game_id", "team_id").agg(
        F.min("game_date").alias("game_date"), F.collect_list(F.struct("player_id", "shots")).alias("players"))
    before = Window.partitionBy("team_id").orderBy("game_date", "game_id").rowsBetween(-n, -1)
    recent = games.select(
        "team_id", "game_id", "game_date", F.count(F.lit(1)).over(before).cast("int").alias("games_used"),
        F.col("players.player_id").alias("present"), F.flatten(F.collect_list("players").over(before)).alias("recent"))
    game = ["team_id", "game_id", "game_date", "games_used"]
    usage = recent.select(*game, "present", F.explode_outer("recent").alias("r")).select(
        *game, "r.player_id", "r.shots", F.array_contains("present", F.col("r.player_id")).alias("plays"))
    usage = usage.groupBy(*game, "player_id").agg(F.sum("shots").alias("shots"), F.first("plays").alias("plays"))
    busiest = F.min(F.when(~F.col("plays"), F.struct((-F.col("shots")).alias("rank"), "player_id")))
    out = usage.groupBy(*game).agg(
        F.sum("shots").alias("total"), F.sum(F.when(F.col("plays"), F.col("shots")).otherwise(0)).alias("available"),
        F.count_if(~F.col("plays")).alias("absent_players"), busiest.alias("top"))
    return out.select(
        "game_id", "team_id", "game_date", "games_used", (F.col("available") / F.col("total")).alias("available_share"),
        "absent_players", F.col("top.player_id").alias("top_absent_player"), (-F.col("top.rank") / F.col("total")).alias("top_absent_share"))
