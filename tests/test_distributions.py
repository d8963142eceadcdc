"""ROC curve, density curve and histograms against direct NumPy
computations over the same values."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from conftest import data_root
from oddsframe.operators import profiling as prof


@pytest.fixture(scope="module")
def preds(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", "game_predictions.parquet"))


def test_density_matches_direct_computation(spark):
    splits = spark.read.parquet(os.path.join(data_root(), "sf0.01", "public_splits.parquet"))
    v = splits.select("public_pct").dropna().toPandas()["public_pct"].to_numpy()
    h = v.std(ddof=1) * len(v) ** (-0.2)
    grid = np.linspace(v.min(), v.max(), 200)
    want = np.exp(-((grid[:, None] - v[None, :]) ** 2) / (2 * h * h)).sum(1) / (len(v) * h * math.sqrt(2 * math.pi))
    got = prof.density_curve(splits, "public_pct").orderBy("point").toPandas()
    assert np.allclose(got["x"], grid) and np.allclose(got["density"], want)


@pytest.mark.parametrize("outlier", [0.0, 1e4])
def test_density_of_uneven_values(spark, outlier):
    rng = np.random.default_rng(5)
    v = np.r_[rng.normal(size=3000), rng.exponential(size=2000) * 3, rng.integers(0, 4, 1000), outlier]
    h = v.std(ddof=1) * len(v) ** (-0.2)
    grid = np.linspace(v.min(), v.max(), 200)
    want = np.exp(-((grid[:, None] - v[None, :]) ** 2) / (2 * h * h)).sum(1) / (len(v) * h * math.sqrt(2 * math.pi))
    got = prof.density_curve(spark.createDataFrame([(float(x),) for x in v], "v double"), "v").orderBy("point").toPandas()
    assert np.abs(got["density"] - want).max() < 1e-9


def test_quantiles_equal_sorted_values(spark, monkeypatch):
    rng = np.random.default_rng(6)
    groups = {"a": rng.normal(size=501), "b": np.repeat([1.0, 2.0, 5e300, -5e300], [7, 1, 2, 3]), "c": np.array([4.0]),
              None: rng.integers(0, 50, 400) / 7, "d": np.r_[np.zeros(1000), 1e-300]}
    rows = [(g, float(x)) for g, v in groups.items() for x in v] + [("a", None), ("a", math.nan), ("e", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = (0.0, 0.1, 0.25, 0.5, 0.99, 1.0)
    for bins in (1000, 3):
        monkeypatch.setattr(prof, "QUANTILE_BINS", bins)
        got = {r["g"]: r for r in prof.exact_quantiles(df, "g", "v", probs).collect()}
        assert set(got) == set(groups)
        for g, v in groups.items():
            assert got[g]["n"] == len(v)
            ranked, want = np.sort(v), []
            for q in probs:
                k = math.floor(q * (len(v) - 1))
                after = ranked[min(k + 1, len(v) - 1)]
                want.append(ranked[k] + (q * (len(v) - 1) - k) * (after - ranked[k]))
            assert list(got[g])[2:] == pytest.approx(want, rel=1e-12, abs=1e-300)


def test_density_is_null_without_spread(spark):
    rows = spark.createDataFrame([(0.5,), (0.5,)], "v double")
    got = prof.density_curve(rows, "v").toPandas()
    assert len(got) == 200 and got["density"].isna().all()


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(11)
    values = np.r_[rng.normal(size=500), [np.nan]]
    df = spark.createDataFrame([("m", None if np.isnan(x) else float(x)) for x in values],
                               "measure string, value double")
    got = prof.equal_width_histogram(df, {"m": 30}).orderBy("bin").toPandas()
    counts, edges = np.histogram(values[~np.isnan(values)], bins=30)
    assert list(got["count"]) == list(counts)
    assert np.allclose(got["bin_lo"], edges[:-1]) and np.allclose(got["bin_hi"], edges[1:])


def test_histogram_of_constant_values(spark):
    df = spark.createDataFrame([("c", 3.0)] * 4, "measure string, value double")
    got = prof.equal_width_histogram(df, {"c": 10}).orderBy("bin").toPandas()
    assert len(got) == 10 and got["count"].sum() == 4
    assert got["bin_lo"].iloc[0] == 2.5 and got["bin_hi"].iloc[-1] == pytest.approx(3.5)
