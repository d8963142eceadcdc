"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment
variable TEST_DATA_DIR; there is no default.
"""

from __future__ import annotations

import datetime
import math
import os
import random
import tempfile

import pytest

from oddsframe.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="oddsframe-tests-")
    session = local_session(cores=8, **{
        "spark.checkpoint.dir": os.path.join(scratch, "shared"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "to_pydatetime"):
        return _norm(v.to_pydatetime())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df_rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df_rows), key=repr)


def assert_same_rows(spark_df, expected_rows, columns=None):
    """Compare a Spark result with a list of row dictionaries as multisets
    of rows, floats to 9 significant digits."""
    columns = columns or spark_df.columns
    got = rows_of(spark_df.collect(), columns)
    want = rows_of(expected_rows, columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, e.g. {mismatches[:3]}"


TABLES = ["odds_lines", "box_scores", "shot_log", "team_aliases", "wagers", "public_splits",
          "game_predictions", "bet_requests"]


def duck(data_dir: str):
    """A DuckDB connection with every feed of a folder as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def sample_games(spark, count: int = 400):
    """Games made up for these tests, with labels that follow one feature."""
    from oddsframe.models.table import FEATURES, MARKETS

    rng = random.Random(3)
    rows = []
    for i in range(count):
        values = [rng.gauss(0, 1) for _ in FEATURES]
        rows.append((f"{i:010d}", *values, *[int(values[0] + rng.gauss(0, 1) > 0) for _ in MARKETS]))
    types = ", ".join(["game_id string", *[f"{f} double" for f in FEATURES], *[f"{m} int" for m in MARKETS.values()]])
    return spark.createDataFrame(rows, types)
