"""Settling every game's bets at a flat stake into a bet ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.functions.odds import net_payout

STAKE = 100.0

LEDGER_COLUMNS = ["game_id", "season", "game_date", "bet_type", "side", "team", "line", "odds",
                  "bet_amount", "result", "profit"]


def _bet(bet_type: str, side: str, team, line, odds, edge):
    """One candidate bet: ``edge`` is the bettor's score against the line
    (positive wins, zero pushes, negative loses)."""
    return F.struct(F.lit(bet_type).alias("bet_type"), F.lit(side).alias("side"),
                    team.alias("team"), line.cast("double").alias("line"),
                    odds.cast("double").alias("odds"), edge.cast("double").alias("_edge"))


def settle_bets(games: DataFrame, stake: float = STAKE, keep: list[str] | None = None) -> DataFrame:
    """Up to six settled bets per game: moneyline, spread and total for both
    sides (the home row of the total is the over, the away row the under).

    ``games`` needs final points (``home_pts``, ``away_pts``) and team codes
    (``home_abbr``, ``away_abbr``).  A bet is absent when its odds, its line
    or either score is missing.  Win pays ``stake*b``, a loss costs the
    stake, a push pays 0.  Rows are generated in place (no join or shuffle).
    """
    c = F.col
    margin = c("home_pts") - c("away_pts")
    total = c("home_pts") + c("away_pts")
    no_line = F.lit(None).cast("double")
    bets = F.array(
        _bet("ml", "home", c("home_abbr"), no_line, c("pinnacle_ml_home"), margin),
        _bet("ml", "away", c("away_abbr"), no_line, c("pinnacle_ml_away"), -margin),
        _bet("spread", "home", c("home_abbr"), c("home_spread"), c("home_spread_odds"), margin + c("home_spread")),
        _bet("spread", "away", c("away_abbr"), c("away_spread"), c("away_spread_odds"), -margin + c("away_spread")),
        _bet("ou", "home", c("home_abbr"), c("ou_line"), c("home_ou_odds"), total - c("ou_line")),
        _bet("ou", "away", c("away_abbr"), c("ou_line"), c("away_ou_odds"), c("ou_line") - total),
    )
    extra = keep or []
    rows = games.select("game_id", "season", "game_date", *extra, F.inline(bets))
    needs_line = F.col("bet_type") != "ml"
    rows = rows.filter(F.col("odds").isNotNull() & F.col("_edge").isNotNull()
                       & (~needs_line | F.col("line").isNotNull()))
    result = F.when(F.col("_edge") > 0, "win").when(F.col("_edge") < 0, "loss").otherwise("push")
    profit = (F.when(F.col("_edge") > 0, net_payout("odds") * stake)
              .when(F.col("_edge") < 0, F.lit(-stake)).otherwise(F.lit(0.0)))
    return rows.withColumns({"bet_amount": F.lit(float(stake)), "result": result,
                             "profit": profit}).select(*LEDGER_COLUMNS, *extra)
