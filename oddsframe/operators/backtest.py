"""Backtests of betting strategies over the bet ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.operators.ordered import running_totals

LEDGER_ORDER = ["game_date", "game_id", "bet_type", "side"]

FAVORITES = "bet_every_ml_favorite"
FADE_PUBLIC = "fade_public_ml_underdogs"
FADE_SHARE = 65.0

STATS_COLUMNS = ["total_bets", "wins", "losses", "pushes", "total_wagered", "total_return", "roi",
                 "max_drawdown", "sharpe_ratio"]


def equity_curve(bets: DataFrame, keys: list[str], order: list[str] = LEDGER_ORDER) -> DataFrame:
    """Running profit (``equity``), its running maximum (``peak``, starting at
    the first bet's equity) and ``drawdown = equity - peak`` per key.

    Runs as a two-level ordered scan, so a key holding most of the ledger
    is still spread over every task."""
    out = running_totals(bets, keys, order, {"equity": "profit"}, peak=("peak", "equity"))
    return out.withColumn("drawdown", F.col("equity") - F.col("peak"))


def max_drawdown(bets: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, max_drawdown): the lowest that running profit falls below its own
    earlier maximum, with the bets of each group in ledger order.

    A stretch of bets is summed up by four numbers: its total, its highest and
    lowest running sum, and its deepest fall.  Those of neighbouring stretches
    combine, so games, days and finally groups are summed up side by side; no task
    sees more than the bets of a game, the games of a day or the days of a group."""
    profit = F.coalesce(F.col("profit").cast("double"), F.lit(0.0))
    rows = bets.select(*keys, *LEDGER_ORDER, F.struct(
        profit.alias("total"), profit.alias("high"), profit.alias("low"), F.lit(0.0).alias("fall")).alias("run"))
    nothing = F.struct(F.lit(0.0).alias("total"), *[F.lit(None).cast("double").alias(c) for c in ("high", "low", "fall")])

    def combine(before: Column, after: Column) -> Column:
        total, run = before["total"], after["run"]
        return F.struct(
            (total + run["total"]).alias("total"), F.greatest(before["high"], total + run["high"]).alias("high"),
            F.least(before["low"], total + run["low"]).alias("low"),
            F.least(before["fall"], run["fall"], total + run["low"] - before["high"]).alias("fall"))

    for by, order in ((["game_date", "game_id"], ["bet_type", "side"]), (["game_date"], ["game_id"]), ([], ["game_date"])):
        stretches = F.array_sort(F.collect_list(F.struct(*order, "run")))
        rows = rows.groupBy(*keys, *by).agg(F.aggregate(stretches, nothing, combine).alias("run"))
    return rows.select(*keys, F.col("run.fall").alias("max_drawdown"))


def strategy_stats(bets: DataFrame, keys: list[str]) -> DataFrame:
    """Counts, money, ROI, maximum drawdown and per-bet Sharpe ratio of the
    bets of each group.  With no keys the whole input is one group and an
    empty input still gives one row (zeros, NULL drawdown)."""
    unit = F.col("profit") / F.col("bet_amount")
    sd = F.stddev_samp(unit)
    agg = bets.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_bets"),
        F.count_if(F.col("result") == "win").alias("wins"),
        F.count_if(F.col("result") == "loss").alias("losses"),
        F.count_if(F.col("result") == "push").alias("pushes"),
        F.coalesce(F.sum("bet_amount"), F.lit(0.0)).alias("total_wagered"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("_profit"),
        F.when((sd == 0) | sd.isNull() | F.isnan(sd), F.lit(0.0)).otherwise(F.avg(unit) / sd).alias("sharpe_ratio"),
    )
    # Both sides have one row for each group.
    group = F.struct(F.lit(0), *keys)
    falls = max_drawdown(bets, keys).select(group.alias("_group"), "max_drawdown")
    return agg.join(falls, group.eqNullSafe(F.col("_group"))).withColumns({
        "total_return": F.col("total_wagered") + F.col("_profit"),
        "roi": F.when(F.col("total_wagered") == 0, 0.0).otherwise(F.col("_profit") / F.col("total_wagered")),
    }).select(*keys, *STATS_COLUMNS)


def tag_strategies(ledger: DataFrame, fade_share: float = FADE_SHARE) -> DataFrame:
    """One row per (bet, strategy that takes it).

    ``bet_every_ml_favorite``: moneyline bets at negative odds.
    ``fade_public_ml_underdogs``: moneyline bets at positive odds in games
    where either side's public share exceeds ``fade_share`` (an underdog
    the public backs counts too).  The ledger must carry the game's
    ``percent_bet_ml_home`` and ``percent_bet_ml_away``."""
    ml = F.col("bet_type") == "ml"
    lopsided = (F.col("percent_bet_ml_home") > fade_share) | (F.col("percent_bet_ml_away") > fade_share)
    names = F.array(
        F.when(ml & (F.col("odds") < 0), F.lit(FAVORITES)),
        F.when(ml & (F.col("odds") > 0) & F.coalesce(lopsided, F.lit(False)), F.lit(FADE_PUBLIC)))
    return (ledger.withColumn("strategy_name", F.explode(F.array_compact(names))))


def backtest(ledger: DataFrame, by_season: bool = True) -> DataFrame:
    """Statistics of every strategy, per season or over all seasons."""
    keys = ["strategy_name", "season"] if by_season else ["strategy_name"]
    return strategy_stats(tag_strategies(ledger), keys)


def backtest_one(ledger: DataFrame, strategy: str) -> DataFrame:
    """Statistics of one strategy over all seasons; always one row."""
    bets = tag_strategies(ledger).filter(F.col("strategy_name") == strategy)
    return strategy_stats(bets, []).select(F.lit(strategy).alias("strategy_name"), *STATS_COLUMNS)
