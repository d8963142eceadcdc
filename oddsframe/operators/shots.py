"""Shot profiles: the shot feed aggregated to one row per game and team
before it meets any other table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.functions.ids import season_label

RIM_FT = 4.0
THREE_FT = 22.0

PROFILE_MEASURES = ["shots_attempts", "shots_made", "threes_attempts", "threes_made",
                    "avg_shot_distance", "at_rim_attempts", "midrange_attempts",
                    "three_plus_attempts", "fg_pct", "three_pct", "rim_freq", "mid_freq",
                    "three_plus_freq"]


def shot_profiles(shots: DataFrame, rim_ft: float = RIM_FT, three_ft: float = THREE_FT) -> DataFrame:
    """Per (game, team): attempts, makes, threes, mean distance, zone counts,
    shooting percentages and zone shares, over shots already de-duplicated
    (see ``distinct_shots``).

    Partial aggregation runs before the shuffle, so a hot (game, team) adds
    one small row per task to the exchange, not its shots."""
    dist = F.col("shot_distance")
    made = F.coalesce(F.col("shot_made"), F.lit(False))
    three = F.col("shot_type") == "3PT"
    agg = (shots
           .groupBy("game_id", "team_id").agg(
               F.count(F.lit(1)).alias("shots_attempts"),
               F.count_if(made).alias("shots_made"),
               F.count_if(three).alias("threes_attempts"),
               F.count_if(three & made).alias("threes_made"),
               F.avg(dist).alias("avg_shot_distance"),
               F.count_if(dist <= rim_ft).alias("at_rim_attempts"),
               F.count_if((dist > rim_ft) & (dist < three_ft)).alias("midrange_attempts"),
               F.count_if(dist >= three_ft).alias("three_plus_attempts")))
    n = F.col("shots_attempts")
    return agg.withColumns({
        "fg_pct": F.col("shots_made") / n,
        "three_pct": F.try_divide(F.col("threes_made").cast("double"), F.col("threes_attempts")),
        "rim_freq": F.col("at_rim_attempts") / n,
        "mid_freq": F.col("midrange_attempts") / n,
        "three_plus_freq": F.col("three_plus_attempts") / n,
    }).select("game_id", "team_id", *PROFILE_MEASURES)


def _profile_name(measure: str) -> str:
    return {"fg_pct": "shot_fg_pct", "three_pct": "shot_three_pct"}.get(measure, measure)


ATTACHED_COLUMNS = ["game_id"] + [f"{side}_{_profile_name(m)}" for side in ("home", "away")
                                  for m in PROFILE_MEASURES]


def attach_shot_profiles(games_with_ids: DataFrame, profiles: DataFrame) -> DataFrame:
    """Both teams' shot measures on every game; a side without a profile (or
    without a team id) keeps its row with NULL measures."""
    out = games_with_ids.select("game_id", "home_team_id", "away_team_id")
    for side in ("home", "away"):
        renamed = profiles.select(
            "game_id", F.col("team_id").alias(f"{side}_team_id"),
            *[F.col(m).alias(f"{side}_{_profile_name(m)}") for m in PROFILE_MEASURES])
        out = out.join(renamed, ["game_id", f"{side}_team_id"], "left")
    return out.select(*ATTACHED_COLUMNS)


def shot_mix_grid(profiles: DataFrame, bins: int = 10) -> DataFrame:
    """Team-games counted on a grid of rim share against three-point share;
    a share of 1 lands in the last bin."""
    def cell(col):
        return F.least(F.floor(F.col(col) * bins), F.lit(bins - 1)).cast("int")

    return (profiles.filter(F.col("rim_freq").isNotNull() & F.col("three_plus_freq").isNotNull())
            .groupBy(cell("rim_freq").alias("rim_bin"), cell("three_plus_freq").alias("three_bin"))
            .agg(F.count(F.lit(1)).alias("team_games")))


WORTH = {"2PT": 2, "3PT": 3}


def shooting_over_expected(shots: DataFrame) -> DataFrame:
    """Points that each player scored in a season beyond what all players of that
    season score from the same distances.

    A shot is expected to bring its worth times the share made among all shots of
    its season, type and whole foot.  Shots without date, result, distance or one of
    the two types are left out.  Shots are counted per player, type and foot before
    they meet the shares, so a player with many shots weighs no more than any other."""
    worth = F.create_map(*[F.lit(x) for item in WORTH.items() for x in item])[F.col("shot_type")]
    spot = ["season", "shot_type", "foot"]
    counts = (
        shots.filter(F.col("shot_type").isin(*WORTH)).dropna(subset=["game_date", "shot_made", "shot_distance"])
        .groupBy(season_label("game_date").alias("season"), "player_id", "shot_type", F.floor("shot_distance").alias("foot"))
        .agg(F.count(F.lit(1)).alias("taken"), F.count_if("shot_made").alias("made")))
    shares = counts.groupBy(*spot).agg((F.sum("made") / F.sum("taken")).alias("share"))
    return counts.join(shares, spot).groupBy("season", "player_id").agg(
        F.sum("taken").alias("attempts"), F.sum(worth * F.col("made")).alias("points"),
        F.sum(worth * F.col("taken") * F.col("share")).alias("expected_points"),
    ).withColumn("points_added", F.col("points") - F.col("expected_points"))
