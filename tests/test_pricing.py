"""Pricing, Kelly and ROI on worked examples."""

from __future__ import annotations

import pytest

from oddsframe.operators import pricing, reports
from oddsframe.operators import requests as rq


def _requests(spark, rows):
    bodies = [(i, "ev", f'{{"odds":{o},"probability":{p},"stake":{s}}}') for i, (p, o, s) in enumerate(rows)]
    df = spark.createDataFrame(bodies, "request_id long, endpoint string, body string")
    return rq.price_ev_requests(rq.validate_requests(df)).orderBy("request_id").collect()


def test_expected_value_vectors(spark):
    rows = _requests(spark, [(0.58, -110, 100), (0.45, -110, 100), (0.5238, -110, 100),
                             (0.50, 200, 100), (0.70, -300, 100)])
    assert [r.ev for r in rows] == [10.73, -14.09, -0.0, 50.0, -6.67]
    assert [r.edge for r in rows] == [0.0562, -0.0738, 0.0, 0.1667, -0.05]
    assert [r.recommendation for r in rows] == ["BET", "PASS", "PASS", "BET", "PASS"]


def test_kelly_vectors(spark):
    df = spark.createDataFrame([("a", "x", 0.58, -110.0), ("b", "x", 0.45, -110.0), ("c", "x", 0.5, 200.0),
                                ("d", "x", 0.6, 0.0), ("e", "x", 0.6, None)],
                               "game_id string, team string, model_prob double, moneyline double")
    got = {r.game_id: r.kelly_fraction for r in pricing.kelly_stakes(df).collect()}
    assert got == {"a": 0.0295, "b": 0.0, "c": 0.0625, "d": None, "e": None}


def test_flat_stake_roi_vector(spark):
    rows = [("2018-19", "ml", -110.0, "win")] * 55 + [("2018-19", "ml", -110.0, "loss")] * 45
    df = spark.createDataFrame(rows, "season string, bet_type string, odds double, result string")
    out = reports.flat_stake_roi(df).first()
    assert (out.total_staked, out.win_rate, round(out.profit, 2), out.roi_percent) == (10000.0, 0.55, 500.0, 5.0)


def test_fair_lines(spark):
    df = spark.createDataFrame([("a", "x", 0.58, -110.0), ("b", "x", 0.4, 150.0), ("c", "x", 1.0, None)],
                               "game_id string, team string, model_prob double, moneyline double")
    got = {r.game_id: (r.fair_line, r.house_edge) for r in pricing.fair_lines(df).collect()}
    assert got["a"][0] == -138 and got["b"][0] == 150 and got["c"] == (None, None)


def test_value_flags_count_ev_of_unflagged_rows(spark):
    import datetime as dt
    d = dt.date(2020, 1, 1)
    df = spark.createDataFrame([(d, "g", "a", 150.0, 0.9, 1), (d, "g", "b", 150.0, 0.5, 0)],
                               "date date, game_id string, team string, moneyline double, model_prob double, "
                               "actual_outcome int")
    daily = pricing.daily_pnl(pricing.value_bets(df)).first()
    assert daily.num_bets == 1
    assert daily.daily_ev == pytest.approx((0.9 * 1.5 - 0.1) + (0.5 * 1.5 - 0.5))
    assert daily.daily_profit == -1.0
    rows = spark.createDataFrame([(d, 2.0, 1, 1.0), (d, 4.0, 0, 0.0), (dt.date(2020, 1, 2), 8.0, 0, 0.0)],
                                 "date date, expected_value double, bet_flag int, profit double")
    assert {r.date.day: r.daily_ev for r in pricing.daily_pnl(rows).collect()} == {1: 6.0, 2: 8.0}
    assert [tuple(r) for r in pricing.daily_pnl(rows, placed_only=True).collect()] == [(d, 2.0, 1.0, 1)]
