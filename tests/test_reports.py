"""Reports, pairing by sequence and table profiles on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from oddsframe.operators import games as g
from oddsframe.operators import reports
from oddsframe.operators.profiling import profile_table


def test_best_ats_needs_twenty_home_games(spark):
    rows = [("A", "2018-19", i % 2) for i in range(20)] + [("B", "2018-19", 1)] * 19 + [("B", "2019-20", int(i < 15)) for i in range(20)]
    got = reports.best_ats(spark.createDataFrame(rows, "home_team string, season string, home_spread_cover int")).collect()
    assert [(r.team, r.season, r.games, r.cover_rate) for r in got] == [("B", "2019-20", 20, 0.75), ("A", "2018-19", 20, 0.5)]
    assert [r.edge_over_coin_flip for r in got] == [0.25, 0.0]
    assert [r.edge_after_vig for r in got] == pytest.approx([0.91 * 0.75 - 0.25, 0.91 * 0.5 - 0.5])


def test_team_profit_takes_team_and_season(spark):
    ledger = spark.createDataFrame(
        [("A", "2018-19", "ml", "win", 90.0), ("A", "2018-19", "ml", "loss", -100.0), ("A", "2018-19", "ou", "push", 0.0),
         ("A", "2019-20", "ml", "win", 50.0), ("O'B", "2018-19", "ml", "win", 10.0), (None, "2018-19", "ml", "win", 10.0)],
        "team string, season string, bet_type string, result string, profit double")
    got = [tuple(r) for r in reports.team_profit(ledger, "A", "2018-19").collect()]
    assert got == [("A", "2018-19", "ml", 2, 1, 1, -10.0, -5.0), ("A", "2018-19", "ou", 1, 0, 0, 0.0, 0.0)]
    assert reports.team_profit(ledger, "O'B").count() == 1
    assert reports.team_profit(ledger).count() == 4


def test_pairs_by_sequence(spark):
    rows = [("g1", 1, "h", 100), ("g1", 2, "a", 90), ("g2", 1, "h", 80), ("g2", 1, "a", 70),
            ("g3", 1, "h", 60), ("g3", 2, "a", 50), ("g3", 2, "b", 40), ("g4", None, "h", 1), ("g4", 2, "a", 2)]
    box = spark.createDataFrame(
        [(game, place, team, pts, 0.5, 0.7, 0.3, 20, 40, 10) for game, place, team, pts in rows],
        "game_id string, game_sequence int, team_id string, pts int, fg_pct double, ft_pct double, fg3_pct double, ast int, reb int, tov int")
    got = sorted((r.game_id, r.home_team_id, r.away_team_id, r.home_box_pts, r.away_box_pts) for r in g.pair_scores_by_sequence(box).collect())
    assert got == [("g1", "h", "a", 100, 90), ("g3", "h", "a", 60, 50), ("g3", "h", "b", 60, 40)]


def test_strict_mode_fails_on_unmapped_teams(spark):
    aliases = spark.createDataFrame([("A", "AAA"), ("B", "BBB")], "team_name string, team_abbr string")
    games = spark.createDataFrame([("g1", "A", "B"), ("g2", "A", "C")], "game_id string, home_team string, away_team string")
    with pytest.raises(ValueError, match="unmapped"):
        g.unmapped_teams(games, aliases, strict=True)
    assert g.unmapped_teams(games.filter("game_id = 'g1'"), aliases, strict=True).count() == 0


def test_profile_matches_pandas(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([None, *range(-5, 40)]), rng.choice(["x", "X", "y", None]), dt.datetime(2020, 1, 1 + i % 3)) for i in range(501)]
    rows = [(i, None if v is None else v / 4, t, at) for i, v, t, at in rows] + [(0, None, "tie", None)]
    got = {r.column_name: r for r in profile_table(spark.createDataFrame(rows, "i long, v double, t string, at timestamp")).collect()}
    table = pd.DataFrame(rows, columns=["i", "v", "t", "at"])
    assert set(got) == set(table.columns)
    assert {c: got[c].non_null for c in got} == table.count().to_dict()
    for column in ("i", "v"):
        want = table[column].describe()
        assert [got[column][k] for k in ("mean", "std", "min", "p25", "p50", "p75", "max")] == pytest.approx(
            [want[k] for k in ("mean", "std", "min", "25%", "50%", "75%", "max")])
    counts = table["t"].value_counts()
    top = min(counts[counts == counts.max()].index)
    assert (got["t"].distinct, got["t"].top, got["t"].top_freq) == (len(counts), top, counts.max())
    assert (got["at"].distinct, got["at"].top, got["at"].mean) == (3, None, None)
