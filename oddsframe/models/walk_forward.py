"""Backtest of models on seasons they have not seen: train on all earlier
seasons, bet the next one."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.functions.odds import expected_value
from oddsframe.models import fitting as fit
from oddsframe.models.logistic import Fit, fit_logistics
from oddsframe.models.metrics import holdout_metrics
from oddsframe.models.table import FEATURES, MARKET_BASELINES, MARKETS, model_table
from oddsframe.operators.ledger import settle_bets
from oddsframe.operators.pricing import is_value_bet

# Games of each label value that the earlier seasons must hold.
MIN_PER_LABEL = 10
BET_TYPES = {"home_win": "ml", "spread": "spread", "ou": "ou"}
PARALLEL_SEASONS = 4


def trainable(table: DataFrame) -> dict[str, list[tuple[str, int]]]:
    """Season -> (market, earlier games) of the markets that can be trained for it,
    from one row of counts per season."""
    counts = table.groupBy("season").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(label).alias(market) for market, label in MARKETS.items()]).collect()
    seasons, games, wins = {}, 0, dict.fromkeys(MARKETS, 0)
    for row in sorted(counts, key=lambda r: r["season"]):
        ready = [(m, games) for m in MARKETS if min(wins[m], games - wins[m]) >= MIN_PER_LABEL]
        if ready:
            seasons[row["season"]] = ready
        games += row["n"]
        wins = {m: wins[m] + row[m] for m in MARKETS}
    return seasons


def fit_seasons(table: DataFrame) -> DataFrame:
    """One logistic regression per season and market, in units of the raw
    features: (season, market, train_games, intercept, weights).

    A season's fit sees only earlier games, dealt to partitions by their own
    number, so later seasons never change it."""
    def one(item):
        season, markets = item
        train, rows = fit.prepare_for_fit(table.filter(F.col("season") < season)), []
        models = fit_logistics(train, FEATURES, [Fit(MARKETS[market]) for market, _ in markets])
        for (market, games), model in zip(markets, models):
            weights = [w / model.stats[f][1] for f, w in zip(FEATURES, model.coefficients)]
            shift = sum(w * model.stats[f][0] for f, w in zip(FEATURES, weights))
            rows.append((season, market, games, model.intercept - shift, weights))
        train.unpersist()
        return rows

    with ThreadPoolExecutor(PARALLEL_SEASONS) as pool:
        models = [row for rows in pool.map(one, trainable(table).items()) for row in rows]
    return table.sparkSession.createDataFrame(
        models, "season string, market string, train_games long, intercept double, weights array<double>")


def walk_forward(games: DataFrame) -> DataFrame:
    """Per season and market: the model's and the market's AUC over the season's
    games, and the result of its value bets at a flat stake.

    ``games`` are labelled games with market margins; they are read several
    times, so pass a stored or cached table."""
    table = model_table(games, keep=("season",))
    models = fit_seasons(table)
    markets = F.inline(F.array(*[
        F.struct(F.lit(m).alias("market"), F.col(label).alias("label"), F.coalesce(MARKET_BASELINES[m], F.lit(0.5)).alias("price"))
        for m, label in MARKETS.items()]))
    rows = table.select("game_id", "season", F.array(*FEATURES).alias("x"), markets)
    # One row per season and market: bounded by the calendar.
    rows = rows.join(F.broadcast(models), ["season", "market"])
    score = F.aggregate(F.zip_with("weights", "x", lambda w, x: w * x), F.col("intercept"), lambda total, part: total + part)
    scored = rows.withColumn("model", 1.0 / (1.0 + F.exp(-score)))
    views = F.inline(F.array(*[F.struct(F.lit(v).alias("view"), F.col(v).alias("probability")) for v in ("model", "price")]))
    metrics = holdout_metrics(scored.select("season", "market", "label", views), ["season", "market", "view"])
    areas = metrics.groupBy("season", "market").agg(
        F.max("n_test").alias("test_games"), F.max(F.when(F.col("view") == "model", F.col("roc_auc"))).alias("roc_auc"),
        F.max(F.when(F.col("view") == "price", F.col("roc_auc"))).alias("market_auc"))

    market_of = F.create_map(*[F.lit(v) for m, bet in BET_TYPES.items() for v in (bet, m)])
    ledger = settle_bets(games).select("game_id", "side", "odds", "bet_amount", "profit", market_of[F.col("bet_type")].alias("market"))
    offered = ledger.join(scored.select("game_id", "season", "market", "model"), ["game_id", "market"])
    prob = F.when(F.col("side") == "home", F.col("model")).otherwise(1.0 - F.col("model"))
    placed = offered.filter(is_value_bet(prob, expected_value(prob, "odds"))).groupBy("season", "market").agg(
        F.count(F.lit(1)).alias("bets"), F.sum("profit").alias("profit"), F.sum("bet_amount").alias("wagered"))
    out = models.join(areas, ["season", "market"]).join(placed, ["season", "market"], "left")
    return out.select(
        "season", "market", "train_games", "test_games", "roc_auc", "market_auc", F.coalesce("bets", F.lit(0)).alias("bets"),
        F.coalesce("profit", F.lit(0.0)).alias("profit"), (F.col("profit") / F.col("wagered")).alias("roi"))
