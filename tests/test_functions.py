"""Column expressions on hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oddsframe.functions import implied_probability, net_payout, normalize_game_id, season_label
from oddsframe.functions.numeric import parse_count, parse_number
from oddsframe.functions.odds import decimal_odds
from oddsframe.operators.cleaning import numbers_where_all_parse
from oddsframe.operators.features import market_vig, rest_days


def test_game_id_repair(spark):
    df = spark.createDataFrame([("21800001",), ("21800001.0",), ("12345678901",), ("0020000001",)], "g string")
    got = [r[0] for r in df.select(normalize_game_id("g")).collect()]
    assert got == ["0021800001", "0021800001", "12345678901", "0020000001"]


def test_season_label(spark):
    df = spark.createDataFrame([(dt.date(2019, 6, 30),), (dt.date(2019, 7, 1),), (dt.date(1999, 10, 1),)], "d date")
    assert [r[0] for r in df.select(season_label("d")).collect()] == ["2018-19", "2019-20", "1999-00"]


@pytest.mark.parametrize("odds, decimal, implied", [
    (-110, 1.9091, 0.5238), (150, 2.5, 0.4), (100, 2.0, 0.5), (-200, 1.5, 0.6667)])
def test_odds_conversion(spark, odds, decimal, implied):
    row = spark.range(1).select(decimal_odds(F.lit(float(odds))).alias("d"),
                                implied_probability(F.lit(float(odds))).alias("p")).first()
    assert round(row.d, 4) == decimal
    assert round(row.p, 4) == implied
    assert abs(row.d * row.p - 1.0) < 1e-12


def test_zero_and_missing_odds(spark):
    df = spark.createDataFrame([(0.0,), (None,)], "o double")
    rows = df.select(implied_probability("o").alias("p"), net_payout("o").alias("b")).collect()
    assert (rows[0].p, rows[0].b) == (1.0, 0.0)
    assert (rows[1].p, rows[1].b) == (None, None)


def test_text_numbers(spark):
    # Junk values made up for this test, of the kinds the box-score feed delivers.
    df = spark.createDataFrame([("x",), ("nan",), ("12.0",), (" 7",), ("12.5",), ("",), (None,), ("1d",)],
                               "v string")
    rows = df.select(parse_number("v").alias("n"), parse_count("v").alias("c")).collect()
    assert [r.n for r in rows] == [None, None, 12.0, 7.0, 12.5, None, None, None]
    assert [r.c for r in rows] == [None, None, 12, 7, None, None, None, None]


def test_only_columns_of_numbers_convert(spark):
    df = spark.createDataFrame([("1", "1", " ", None, 1), ("2.5", "x", "7", None, 2), (None, "3", "nan", None, 3)],
                               "`a b` string, mixed string, gaps string, none string, n int")
    got = numbers_where_all_parse(df)
    assert dict(got.dtypes) == {"a b": "double", "mixed": "string", "gaps": "double", "none": "double", "n": "int"}
    assert sorted(map(tuple, got.collect()), key=lambda r: r[4]) == [
        (1.0, "1", None, None, 1), (2.5, "x", 7.0, None, 2), (None, "3", None, None, 3)]
    assert dict(numbers_where_all_parse(df, ["mixed"]).dtypes) == dict(df.dtypes)
    assert numbers_where_all_parse(df.limit(0)).count() == 0


def test_margins_of_markets_with_a_missing_side(spark):
    prices = ["pinnacle_ml_home", "pinnacle_ml_away", "home_spread_odds", "away_spread_odds", "home_ou_odds", "away_ou_odds"]
    df = spark.createDataFrame([(100.0, None, 100.0, None, 100.0, 100.0)], ", ".join(f"{c} double" for c in prices))
    margins = ["vig_ml", "vig_spread", "vig_ou"]
    assert tuple(market_vig(df).select(margins).first()) == (None, -0.5, 0.0)
    assert tuple(market_vig(df, strict=True).select(margins).first()) == (None, None, 0.0)


def test_rest_days_of_a_team_named_on_both_sides(spark):
    rows = [("1", "home", 1), ("2", "home", 3), ("2", "away", 3), ("3", "away", 4), ("4", "home", 4)]
    df = spark.createDataFrame([(g, s, "AAA", "2018-19", dt.date(2019, 1, d)) for g, s, d in rows],
                               "game_id string, side string, team_abbr string, season string, game_date date")
    got = {(r.game_id, r.side): (r.rest_days, r.back_to_back) for r in rest_days(df).collect()}
    assert got == {("1", "home"): (None, 0), ("2", "home"): (2, 0), ("2", "away"): (2, 0), ("3", "away"): (1, 1), ("4", "home"): (0, 0)}
