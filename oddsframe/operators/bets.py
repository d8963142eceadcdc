"""Individual wagers: de-duplication, gap filling, public splits and the
bet-level modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.functions.ids import normalize_game_id
from oddsframe.functions.odds import decimal_odds, implied_probability, net_payout
from oddsframe.operators.ordered import fill_gaps
from oddsframe.operators.profiling import exact_median

# Public share above which a bet sides against a heavy public (0-1 scale).
FADE_THRESHOLD = 0.6


def distinct_bets(wagers: DataFrame) -> DataFrame:
    """One row per bet id with a padded game id.  Repeated deliveries carry
    the same bet id and identical values, so the bet id alone de-duplicates."""
    return wagers.dropDuplicates(["bet_id"]).withColumn("game_id", normalize_game_id("game_id"))


def fill_odds_gaps(bets: DataFrame, cols: tuple[str, ...] = ("open_odds", "close_odds")) -> DataFrame:
    """Fill missing odds of each bet from the latest earlier known value of
    its game (bets ordered by placed_at, then bet_id), else the earliest
    later one."""
    return fill_gaps(bets, ["game_id"], ["placed_at", "bet_id"], list(cols))


def latest_public_split(splits: DataFrame) -> DataFrame:
    """The share of the latest snapshot per (padded game id, team)."""
    return (splits.withColumn("game_id", normalize_game_id("game_id"))
            .groupBy("game_id", "team")
            .agg(F.max_by("public_pct", "captured_at").alias("public_pct")))


def with_public_share(bets: DataFrame, splits: DataFrame) -> DataFrame:
    return bets.join(latest_public_split(splits), ["game_id", "team"], "left")


def signal_columns(filled_pct: str = "public_pct") -> dict:
    return {
        "odds_movement": F.col("close_odds") - F.col("open_odds"),
        "is_fading_public": F.when(F.col(filled_pct) > FADE_THRESHOLD, 1).otherwise(0),
        "target": F.when(F.col("outcome") == "win", 1).otherwise(0),
    }


def bet_signals(bets: DataFrame, splits: DataFrame) -> DataFrame:
    """Line movement, fade-the-public flag and win target of every bet."""
    return with_public_share(bets, splits).withColumns(signal_columns()).select(
        "bet_id", "odds_movement", "public_pct", "is_fading_public", "target")


def fill_public_share_median(splits: DataFrame) -> DataFrame:
    """Missing public shares replaced by the exact median of all snapshots
    (a distributed exact quantile, applied as a scalar)."""
    median = exact_median(splits, "public_pct")
    return splits.select("game_id", "team", "captured_at",
                         F.coalesce(F.col("public_pct"), F.lit(median).cast("double")).alias("public_pct"))


MODELLING_COLUMNS = ["bet_id", "game_id", "team", "outcome", "open_odds", "close_odds", "moneyline",
                     "game_date", "season", "home_team", "away_team", "public_pct", "implied_prob",
                     "odds_movement", "is_fading_public", "target"]


def bets_modeling_table(bets: DataFrame, games: DataFrame, splits: DataFrame) -> DataFrame:
    """Settled bets with gap-filled odds, their game, the latest public share
    (missing shares take the median of all snapshots), implied probability,
    line movement, fade flag and win target."""
    settled = fill_odds_gaps(bets.filter(F.col("outcome").isNotNull()))
    median = exact_median(splits, "public_pct")
    game_cols = games.select("game_id", "game_date", "season", "home_team", "away_team")
    out = with_public_share(settled, splits).join(game_cols, "game_id", "left")
    out = out.withColumn("public_pct", F.coalesce(F.col("public_pct"), F.lit(median).cast("double")))
    out = out.withColumns({"implied_prob": implied_probability("moneyline"), **signal_columns()})
    return out.select(*MODELLING_COLUMNS)


def implied_probabilities(bets: DataFrame) -> DataFrame:
    """Implied probability of each bet's taken, opening and closing odds."""
    return bets.select("bet_id", implied_probability("moneyline").alias("implied_prob"),
                       implied_probability("open_odds").alias("implied_open"),
                       implied_probability("close_odds").alias("implied_close"))


def payout_multipliers(bets: DataFrame) -> DataFrame:
    """Net payout per unit stake and decimal odds of each bet's odds."""
    return bets.select("bet_id", "moneyline", net_payout("moneyline").alias("payout_multiplier"),
                       decimal_odds("moneyline").alias("decimal_odds"))
