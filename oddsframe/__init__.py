"""oddsframe: sports-betting market analytics as Spark DataFrame jobs.

The package turns raw odds, box-score and shot feeds into game-level tables,
derives market and matchup features, settles and backtests bets, evaluates
and trains win-probability models with Spark MLlib, and prices bets by
expected value.  Every operator is a function from DataFrames to a
DataFrame, so the whole pipeline is one lazy plan that Catalyst optimises.
"""

__version__ = "0.1.0"
