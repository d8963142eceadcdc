"""Pricing of model predictions: expected value, value-bet flags, realised
profit, Kelly stakes and fair lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.functions.odds import implied_probability, net_payout
from oddsframe.operators.ordered import running_totals

MIN_EV, PROB_LO, PROB_HI = 0.02, 0.40, 0.65
KELLY_FRACTION = 0.25


def is_value_bet(prob: Column, expected: Column, min_ev: float = MIN_EV, lo: float = PROB_LO, hi: float = PROB_HI) -> Column:
    """Whether unit expected value and probability fall in the value band."""
    return (expected >= min_ev) & prob.between(lo, hi)


def value_bets(preds: DataFrame, min_ev: float = MIN_EV, lo: float = PROB_LO,
               hi: float = PROB_HI) -> DataFrame:
    """Unit-stake expected value, value-bet flag and settled profit of each
    prediction: flagged when EV >= ``min_ev`` and ``lo <= p <= hi``; profit
    is b on a win, -1 on a loss (or unknown outcome), 0 when not flagged."""
    p = F.col("model_prob")
    b = net_payout("moneyline")
    ev = p * b - (1.0 - p)
    flag = F.when(is_value_bet(p, F.col("expected_value"), min_ev, lo, hi), 1).otherwise(0)
    profit = (F.when(F.col("bet_flag") == 0, F.lit(0.0))
              .when(F.col("actual_outcome") == 1, b).otherwise(F.lit(-1.0)))
    return preds.withColumn("expected_value", ev).withColumn("bet_flag", flag).withColumn("profit", profit)


def ev_simulation(preds: DataFrame) -> DataFrame:
    """Value bets with the running profit over all predictions ordered by
    date, game and team (a two-level ordered scan)."""
    priced = value_bets(preds)
    out = running_totals(priced, [], ["date", "game_id", "team"], {"cum_profit": "profit"})
    return out.select("date", "game_id", "team", "model_prob", "moneyline", "expected_value",
                      "bet_flag", "profit", "cum_profit")


def daily_pnl(priced: DataFrame, placed_only: bool = False) -> DataFrame:
    """Per day: EV of every candidate (flagged or not), realised profit and
    number of value bets.  With ``placed_only`` the EV too covers only value
    bets, and days without any are left out."""
    if placed_only:
        priced = priced.filter("bet_flag = 1")
    return priced.groupBy("date").agg(
        F.coalesce(F.sum("expected_value"), F.lit(0.0)).alias("daily_ev"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("daily_profit"),
        F.coalesce(F.sum("bet_flag").cast("long"), F.lit(0)).alias("num_bets"))


def cumulative_ev(daily: DataFrame) -> DataFrame:
    """Running totals of daily EV and profit by date."""
    out = running_totals(daily, [], ["date"], {"cum_ev": "daily_ev", "cum_profit": "daily_profit"})
    return out.select("date", "cum_ev", "cum_profit")


def kelly_stakes(preds: DataFrame, fraction: float = KELLY_FRACTION) -> DataFrame:
    """Fractional Kelly share of bankroll, ``max(0, f*(b*p - (1-p))/b)`` to 4
    places; NULL for missing or zero odds."""
    p = F.col("model_prob")
    b = net_payout("moneyline")
    k = F.lit(fraction) * (b * p - (1.0 - p)) / b
    kelly = F.when(b.isNull() | (b == 0), F.lit(None).cast("double")).otherwise(
        F.round(F.when(k < 0, F.lit(0.0)).otherwise(k), 4))
    return preds.select("game_id", "team", kelly.alias("kelly_fraction"))


def fair_lines(preds: DataFrame) -> DataFrame:
    """The fair American line of each model probability (negative for
    favourites, positive for underdogs, truncated toward zero) and the house
    edge of the market price against it, in percentage points."""
    p = F.col("model_prob")
    line = F.when(p >= 0.5, -100.0 * p / (1.0 - p)).otherwise(100.0 * (1.0 - p) / p)
    fair = F.when((p == 0) | (p == 1) | p.isNull(), F.lit(None)).otherwise(line).cast("long")
    edge = 100.0 * (implied_probability("moneyline") - p)
    return preds.select("game_id", "team", "model_prob", fair.alias("fair_line"), edge.alias("house_edge"))


def market_probability(odds) -> Column:
    """The market's implied probability, 0.5 when its price is missing."""
    return F.coalesce(implied_probability(odds), F.lit(0.5))


def model_vs_market(preds: DataFrame) -> DataFrame:
    """Outcome, model probability and market-implied probability (0.5 when
    the market price is missing) of each prediction, with the edge."""
    market = market_probability("moneyline")
    return preds.select("game_id", "team", "actual_outcome", "model_prob",
                        market.alias("market_prob"), (F.col("model_prob") - market).alias("edge"))
