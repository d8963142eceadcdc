"""The model table: pre-game market features and the three market labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsframe.operators.features import LABEL_COLUMNS
from oddsframe.operators.requests import MODEL_FEATURES

FEATURES = list(MODEL_FEATURES)
# Market -> label column.
MARKETS = {"home_win": "home_win", "spread": "home_spread_cover", "ou": "ou_over_win"}
# Market -> the market's own implied probability of the label, a baseline.
MARKET_BASELINES = {"home_win": "prob_ml_home", "spread": "prob_spread_home", "ou": "prob_ou_over"}

# Numeric columns that are no features in the "all_numeric" preset.
RESULTS = [*LABEL_COLUMNS, "home_pts", "away_pts", "total_pts", "actual_margin"]


def select_features(games: DataFrame, preset: str = "pre_game") -> list[str]:
    """Names of the features of a preset.

    ``pre_game``: the 14 lines, prices, public shares and margins known before
    a game.  ``all_numeric``: every numeric column but ids, labels and final
    scores.  That keeps statistics of the game itself, box-score points too,
    so such models explain results and cannot predict them."""
    if preset == "pre_game":
        return FEATURES
    if preset != "all_numeric":
        raise ValueError(f"unknown feature preset: {preset}")
    return [f.name for f in games.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in RESULTS and not f.name.lower().endswith("_id")]


def model_table(games: DataFrame, fill_missing: bool = True, keep: tuple[str, ...] = (), features: list[str] = FEATURES) -> DataFrame:
    """One row per game: the 14 pre-game features (lines, prices, public
    shares and margins; in-game statistics and scores are excluded so the
    models cannot see the result) and the three labels.  Missing features
    are 0 unless ``fill_missing`` is False.  Columns to ``keep`` come along.
    Other ``features`` can be named."""
    cols = [F.col(f).cast("double") for f in features]
    if fill_missing:
        cols = [F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0)) for c in cols]
    return games.select("game_id", *keep, *[c.alias(f) for c, f in zip(cols, features)],
                        *[F.col(lbl).cast("int").alias(lbl) for lbl in dict.fromkeys(MARKETS.values())],
                        *[F.col(b) for b in MARKET_BASELINES.values() if b in games.columns and b not in features])


def complete_cases(table: DataFrame) -> DataFrame:
    return table.na.drop(subset=FEATURES)
