"""Jobs that report on the games table and the bet ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsframe.operators import backtest as bt
from oddsframe.operators import reports
from oddsframe.operators.ledger import LEDGER_COLUMNS
from oddsframe.plans import pipeline as p
from oddsframe.plans import published
from oddsframe.plans import sql_statements as R
from oddsframe.session import job_dir
from oddsframe.sources.tables import write_table


def house_edge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bookmaker's mean margin per market, from the raw odds feed."""
    return reports.house_edge(p.games_vig(spark, data_dir))


def league_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses and scoring per team and season."""
    return reports.league_standings(published.games(spark, data_dir))


def settle_bet_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle all bets and publish the ledger partitioned by season."""
    return published.ledger(spark, data_dir, anew=True).select(*LEDGER_COLUMNS)


def team_profit_job(spark: SparkSession, data_dir: str, team: str | None = None,
                    season: str | None = None) -> DataFrame:
    return reports.team_profit(published.ledger(spark, data_dir), team, season)


def public_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.public_sentiment(published.games(spark, data_dir))


def best_ats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.best_ats(published.games(spark, data_dir))


def flat_stake_roi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flat_stake_roi(published.ledger(spark, data_dir))


SHARES = ["percent_bet_ml_home", "percent_bet_ml_away"]


def backtest_strategies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both strategies per season; writes the strategy results table."""
    stats = bt.backtest(published.ledger(spark, data_dir, keep=SHARES), by_season=True)
    return write_table(stats, job_dir(spark, data_dir, "published", "strategy_results"))


def backtest_favorites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.backtest_one(published.ledger(spark, data_dir, keep=SHARES), bt.FAVORITES)


def backtest_fade_public_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.backtest_one(published.ledger(spark, data_dir, keep=SHARES), bt.FADE_PUBLIC)


def strategy_equity_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    curve = bt.equity_curve(published.ledger(spark, data_dir), ["bet_type"], ["game_date", "game_id", "side"])
    return curve.select("game_id", "bet_type", "side", "game_date", "profit", "equity", "peak",
                        "drawdown")


# ------------------------------------------------ SQL statements of results
# Independent single-node SQL statements of what the jobs above return.

HOUSE_EDGE_SQL = R.with_ctes(R.ODDS_ROWS, select="""
SELECT avg(vig_ml) AS avg_vig_ml, avg(vig_spread) AS avg_vig_spread, avg(vig_ou) AS avg_vig_ou FROM vig""")

SETTLE_BET_LEDGER_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, R.LEDGER, select="""
SELECT game_id, season, game_date, bet_type, side, team, line, odds, bet_amount, result, profit FROM ledger""")

TEAM_PROFIT_ALL_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, R.LEDGER, select="""
SELECT team, season, bet_type, count(*) AS total_bets, count(*) FILTER (WHERE result = 'win') AS wins,
       count(*) FILTER (WHERE result = 'loss') AS losses, sum(profit) AS total_profit,
       avg(profit) AS avg_profit_per_bet
FROM ledger WHERE team IS NOT NULL GROUP BY team, season, bet_type""")

PUBLIC_SENTIMENT_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, select="""
SELECT CASE WHEN percent_bet_ml_home > 70 THEN 'heavy_home' WHEN percent_bet_ml_home < 30 THEN 'heavy_away'
            ELSE 'balanced' END AS public_sentiment,
       count(*) AS games, avg(CASE WHEN actual_margin > 0 THEN 1.0 ELSE 0.0 END) AS home_win_rate,
       avg(actual_margin) AS avg_margin
FROM labelled WHERE percent_bet_ml_home IS NOT NULL GROUP BY 1""")

BEST_ATS_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, select="""
SELECT team, season, games, cover_rate, cover_rate - 0.5 AS edge_over_coin_flip,
       0.91e0 * cover_rate - (1 - cover_rate) AS edge_after_vig
FROM (SELECT home_team AS team, season, count(*) AS games, avg(CAST(home_spread_cover AS DOUBLE)) AS cover_rate
      FROM labelled GROUP BY home_team, season)
WHERE games >= 20""")

FLAT_STAKE_ROI_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, R.LEDGER, select=f"""
SELECT season, bet_type, price, wins, losses, avg_odds, wins + losses AS total_bets,
       100.0 * (wins + losses) AS total_staked, profit,
       round(wins / (wins + losses), 4) AS win_rate, round(100.0 * profit / (100.0 * (wins + losses)), 2) AS roi_percent
FROM (SELECT *, 100.0 * (wins * {R._payout('avg_odds')} - losses) AS profit FROM (
  SELECT season, bet_type, CASE WHEN odds < 0 THEN 'favorite' ELSE 'underdog' END AS price,
         count(*) FILTER (WHERE result = 'win') AS wins, count(*) FILTER (WHERE result = 'loss') AS losses,
         avg(odds) AS avg_odds
  FROM ledger WHERE result IN ('win', 'loss') GROUP BY 1, 2, 3))""")

BACKTEST_FAVORITES_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, R.LEDGER, R._strategy_curve(R.FAVORITES_WHERE, ""),
                                     select=f"SELECT 'bet_every_ml_favorite' AS strategy_name, {R.STRATEGY_STATS_SQL} FROM curve")

BACKTEST_FADE_PUBLIC_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, R.LEDGER, R._strategy_curve(R.FADE_WHERE, ""),
                                       select=f"SELECT 'fade_public_ml_underdogs' AS strategy_name, {R.STRATEGY_STATS_SQL} FROM curve")

BACKTEST_STRATEGIES_SQL = R.with_ctes(
    R.ODDS_ROWS, R.BOX_ROWS, R.LEDGER,
    R._strategy_curve(f"({R.FAVORITES_WHERE}) OR ({R.FADE_WHERE})", "strategy_name, season").replace(
        "picked AS (SELECT * FROM ledger WHERE",
        "picked AS (SELECT *, CASE WHEN odds < 0 THEN 'bet_every_ml_favorite' ELSE 'fade_public_ml_underdogs' END"
        " AS strategy_name FROM ledger WHERE"),
    select=f"SELECT strategy_name, season, {R.STRATEGY_STATS_SQL} FROM curve GROUP BY strategy_name, season")

STRATEGY_EQUITY_CURVE_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, R.LEDGER, select="""
SELECT game_id, bet_type, side, game_date, profit, equity, peak, equity - peak AS drawdown
FROM (SELECT *, max(equity) OVER (PARTITION BY bet_type ORDER BY game_date, game_id, side
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
      FROM (SELECT *, sum(profit) OVER (PARTITION BY bet_type ORDER BY game_date, game_id, side
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
            FROM ledger))""")

LEAGUE_STANDINGS_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, select="""
SELECT team, season, count(*) AS games, count(*) FILTER (WHERE pf > pa) AS wins,
       count(*) FILTER (WHERE pf < pa) AS losses, count(*) FILTER (WHERE pf > pa) / count(*) AS win_pct,
       avg(pf) AS avg_points_for, avg(pa) AS avg_points_against
FROM (SELECT season, home_abbr AS team, home_pts AS pf, away_pts AS pa FROM labelled
      UNION ALL SELECT season, away_abbr, away_pts, home_pts FROM labelled)
WHERE team IS NOT NULL AND pf IS NOT NULL AND pa IS NOT NULL
GROUP BY team, season""")
