"""The two-level ordered scan equals a plain window, whatever the cut."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oddsframe.operators.backtest import equity_curve, max_drawdown, strategy_stats
from oddsframe.operators.ordered import fill_gaps, running_totals


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(2000):
        key = rng.choice(["hot", "hot", "hot", "hot", "b", "c", None])
        value = rng.choice([-100.0, -100.0, 150.0, 90.0, None])
        rows.append((key, i, value, rng.choice([None, None, float(i)])))
    return spark.createDataFrame(rows, "k string, t int, v double, x double")


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_running_totals_equal_window(skewed, parts):
    out = running_totals(skewed, ["k"], ["t"], {"eq": "v"}, peak=("pk", "eq"), parts=parts)
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    ref = skewed.withColumn("eq2", F.sum(F.coalesce("v", F.lit(0.0))).over(w))
    ref = ref.withColumn("pk2", F.max("eq2").over(w)).select("t", "eq2", "pk2")
    bad = out.join(ref, "t").filter((F.abs(F.col("eq") - F.col("eq2")) > 1e-9)
                                    | (F.abs(F.col("pk") - F.col("pk2")) > 1e-9))
    assert bad.count() == 0
    assert out.count() == skewed.count()


def test_fill_gaps_row_by_row(skewed):
    got = {r.t: r.x for r in fill_gaps(skewed, ["k"], ["t"], ["x"]).collect()}
    rows = sorted(skewed.collect(), key=lambda r: r.t)
    for i, row in enumerate(rows):
        before = [r.x for r in rows[: i + 1] if r.k == row.k and r.x is not None]
        after = [r.x for r in rows[i:] if r.k == row.k and r.x is not None]
        assert got[row.t] == (before[-1] if before else after[0] if after else None)


def test_running_totals_with_one_of_two_keys_missing(spark):
    rows = [("a", None, i, 1.0) for i in range(30)] + [(None, None, i, 1.0) for i in range(5)] + [("a", "b", 0, 7.0)]
    df = spark.createDataFrame(rows, "k string, l string, t int, v double")
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        out = running_totals(df, ["k", "l"], ["t"], {"s": "v"}, peak=("top", "s"), parts=3).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert len(out) == len(rows)
    assert all(r.s == r.top == (7.0 if r.l else r.t + 1) for r in out)


def test_fill_gaps_example(spark):
    df = spark.createDataFrame([("g", 1, None), ("g", 2, -110.0), ("g", 3, None), ("g", 4, -120.0)],
                               "k string, t int, x double")
    got = [r.x for r in fill_gaps(df, ["k"], ["t"], ["x"]).orderBy("t").collect()]
    assert got == [-110.0, -110.0, -110.0, -120.0]


def _bets(spark, profits):
    rows = [(dt.date(2020, 1, 1 + i), f"{i:010d}", "ml", "home", p, 100.0,
             "win" if p > 0 else "loss") for i, p in enumerate(profits)]
    return spark.createDataFrame(rows, "game_date date, game_id string, bet_type string, side string, "
                                       "profit double, bet_amount double, result string")


def test_drawdown_equals_that_of_the_equity_curve(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), dt.date(2020, 1, rng.randint(1, 9)), f"{rng.randint(0, 20):010d}", bet, side, rng.choice([-100.0, 90.0, 150.0, 0.0, None]))
            for bet in ("ml", "ou") for side in ("home", "away") for _ in range(60)]
    bets = spark.createDataFrame(list(dict.fromkeys(rows)), "k string, game_date date, game_id string, bet_type string, side string, profit double")
    bets = bets.dropDuplicates(["k", "game_date", "game_id", "bet_type", "side"]).cache()
    for keys in (["k"], []):
        want = equity_curve(bets, keys).groupBy(*keys).agg({"drawdown": "min"}).collect()
        got = max_drawdown(bets, keys)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want))
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "MapIn" not in plan


def test_opening_loss_is_no_drawdown(spark):
    row = strategy_stats(_bets(spark, [-100.0, -100.0, 150.0]), []).first()
    assert row.max_drawdown == -100.0
    assert row.total_bets == 3 and row.wins == 1 and row.losses == 2


def test_single_and_empty_strategy(spark):
    one = strategy_stats(_bets(spark, [50.0]), []).first()
    assert one.sharpe_ratio == 0.0
    empty = strategy_stats(_bets(spark, [50.0]).limit(0), []).first()
    assert (empty.total_bets, empty.total_wagered, empty.roi, empty.sharpe_ratio) == (0, 0.0, 0.0, 0.0)
    assert empty.max_drawdown is None
