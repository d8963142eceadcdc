"""Splits, folds, scaling, logistic fits and model persistence."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest

from conftest import data_root
from oddsframe.plans import pipeline as p


def _newton(z, y, w, c=1.0):
    n, d = z.shape
    a = np.c_[z, np.ones(n)]
    beta = np.zeros(d + 1)
    for _ in range(100):
        prob = 1 / (1 + np.exp(-a @ beta))
        grad = c * a.T @ (w * (prob - y))
        grad[:d] += beta[:d]
        hess = c * (a.T * (w * prob * (1 - prob))) @ a
        hess[np.arange(d), np.arange(d)] += 1
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_walk_forward_ignores_later_seasons(spark):
    from oddsframe.models.walk_forward import walk_forward

    games = p.labelled_games(spark, os.path.join(data_root(), "sf0.01")).cache()
    first = [r[0] for r in games.select("season").distinct().orderBy("season").limit(4).collect()]
    short = walk_forward(games.filter(games.season.isin(first[:3]))).collect()
    long = walk_forward(games.filter(games.season.isin(first))).collect()
    assert {r["season"] for r in long} - {r["season"] for r in short} == {first[3]}
    assert sorted(short) == sorted(r for r in long if r["season"] in first[:3])
    assert all(r["train_games"] >= 20 and (r["roi"] is None) == (r["bets"] == 0) for r in long)
