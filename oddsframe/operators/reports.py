"""Market reports over the games table and the bet ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.functions.odds import net_payout

# Payout of a winning bet at -110 per unit staked, rounded as the report states it.
PAYOUT_AT_MINUS_110 = 0.91

TEAM_PROFIT_SQL = """
SELECT team, season, bet_type,
       COUNT(*) AS total_bets,
       COUNT_IF(result = 'win') AS wins,
       COUNT_IF(result = 'loss') AS losses,
       SUM(profit) AS total_profit,
       AVG(profit) AS avg_profit_per_bet
FROM {ledger}
WHERE team IS NOT NULL
  AND (:team IS NULL OR team = :team)
  AND (:season IS NULL OR season = :season)
GROUP BY team, season, bet_type
ORDER BY team, season, bet_type
"""


def team_profit(ledger: DataFrame, team: str | None = None, season: str | None = None) -> DataFrame:
    """Bets, wins, losses and profit per market for a team and season, with
    both bound as query parameters (NULL selects every value).  Pushes
    count as bets; the request's stake has no effect."""
    return ledger.sparkSession.sql(TEAM_PROFIT_SQL, args={"team": team, "season": season},
                                   ledger=ledger)


def public_sentiment(games: DataFrame, heavy: float = 70.0, light: float = 30.0) -> DataFrame:
    """Home win rate and mean margin by how heavily the public backs the home
    moneyline: above ``heavy`` is heavy_home, below ``light`` heavy_away."""
    share = F.col("percent_bet_ml_home")
    bucket = (F.when(share > heavy, "heavy_home").when(share < light, "heavy_away")
              .otherwise("balanced"))
    return (games.filter(share.isNotNull())
            .groupBy(bucket.alias("public_sentiment"))
            .agg(F.count(F.lit(1)).alias("games"),
                 F.avg(F.when(F.col("actual_margin") > 0, 1.0).otherwise(0.0)).alias("home_win_rate"),
                 F.avg("actual_margin").alias("avg_margin")))


def house_edge(games: DataFrame) -> DataFrame:
    """The bookmaker's mean margin in each market over all games."""
    return games.agg(F.avg("vig_ml").alias("avg_vig_ml"),
                     F.avg("vig_spread").alias("avg_vig_spread"),
                     F.avg("vig_ou").alias("avg_vig_ou"))


def best_ats(games: DataFrame, min_games: int = 20) -> DataFrame:
    """Home teams ranked by how often they covered the spread in a season,
    with the edge over a coin flip and after the vig; at least
    ``min_games`` home games."""
    rate = F.col("cover_rate")
    return (games.groupBy(F.col("home_team").alias("team"), "season")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.avg(F.col("home_spread_cover").cast("double")).alias("cover_rate"))
            .filter(F.col("games") >= min_games)
            .withColumns({"edge_over_coin_flip": rate - 0.5,
                          "edge_after_vig": F.lit(PAYOUT_AT_MINUS_110) * rate - (1.0 - rate)})
            .orderBy(F.col("edge_after_vig").desc(), "team", "season"))


def flat_stake_roi(ledger: DataFrame, stake: float = 100.0) -> DataFrame:
    """Return on a flat stake per season, market and price sign, from win and
    loss counts and the group's average odds (pushes are left out)."""
    price = F.when(F.col("odds") < 0, "favorite").otherwise("underdog")
    grouped = (ledger.filter(F.col("result").isin("win", "loss"))
               .groupBy("season", "bet_type", price.alias("price"))
               .agg(F.count_if(F.col("result") == "win").alias("wins"),
                    F.count_if(F.col("result") == "loss").alias("losses"),
                    F.avg("odds").alias("avg_odds")))
    total = F.col("wins") + F.col("losses")
    profit = stake * (F.col("wins") * net_payout("avg_odds") - F.col("losses"))
    out = grouped.withColumns({"total_bets": total, "total_staked": stake * total.cast("double"),
                               "profit": profit})
    return out.withColumns({
        "win_rate": F.coalesce(F.round(F.try_divide(F.col("wins").cast("double"), F.col("total_bets")), 4), F.lit(0.0)),
        "roi_percent": F.coalesce(F.round(F.try_divide(100.0 * F.col("profit"), F.col("total_staked")), 2), F.lit(0.0)),
    }).select("season", "bet_type", "price", "wins", "losses", "avg_odds", "total_bets",
              "total_staked", "profit", "win_rate", "roi_percent")


def league_standings(games: DataFrame) -> DataFrame:
    """Per team code and season: games, wins, losses, win share and mean
    points scored and allowed, from both sides of every game with final
    scores.  A tie counts as neither win nor loss."""
    sides = F.explode(F.array(
        F.struct(F.col("home_abbr").alias("team"), F.col("home_pts").alias("pf"), F.col("away_pts").alias("pa")),
        F.struct(F.col("away_abbr").alias("team"), F.col("away_pts").alias("pf"), F.col("home_pts").alias("pa"))))
    rows = (games.filter(F.col("home_pts").isNotNull() & F.col("away_pts").isNotNull())
            .select("season", sides.alias("s")).select("season", "s.*")
            .filter(F.col("team").isNotNull()))
    out = rows.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("pf") > F.col("pa")).alias("wins"),
        F.count_if(F.col("pf") < F.col("pa")).alias("losses"),
        F.avg("pf").alias("avg_points_for"), F.avg("pa").alias("avg_points_against"))
    return out.withColumn("win_pct", F.col("wins") / F.col("games")).select(
        "team", "season", "games", "wins", "losses", "win_pct", "avg_points_for", "avg_points_against")
