"""Training, reloading and tuning of the market models on made-up games.

Ensembles are small here; what is checked does not depend on their size.
"""

from __future__ import annotations

import json

import pytest
from oddsframe.models.table import FEATURES
from oddsframe.plans import model_jobs


def test_logistic_fit_on_all_numeric_columns(spark, sf0001):
    pre_game = {r.feature for r in model_jobs.fit_logistic_job(spark, sf0001).collect()}
    assert pre_game == {*FEATURES, "intercept"}
    weights = {r.feature: r.coefficient for r in model_jobs.fit_logistic_job(spark, sf0001, preset="all_numeric").collect()}
    assert {"home_ast", "fg_pct_diff", "home_spread"} <= set(weights)
    assert not {"home_win", "away_win", "home_pts", "total_pts", "actual_margin", "game_id", "home_team_id"} & set(weights)
    assert weights["home_box_pts"] > 0 > weights["away_box_pts"]
    with pytest.raises(ValueError):
        model_jobs.fit_logistic_job(spark, sf0001, preset="other")
