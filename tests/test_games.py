"""Pairing, labels, margins and settlement on hand-built feeds."""

from __future__ import annotations

import datetime as dt


from oddsframe.operators import features, games as g
from oddsframe.operators.ledger import settle_bets
from oddsframe.sources.odds import clean_odds
from oddsframe.sources.schemas import ODDS_LINES

T0 = dt.datetime(2019, 1, 2, 12, 0)
T1 = dt.datetime(2019, 1, 3, 12, 0)


def _row(game, loc, team, opp, ml, spread=-5.0, spread_odds=-110.0, ou_line=210.0, ou_odds=-110.0,
         pct=50.0, pts=100, total=200, at=T0, date="2019-01-01"):
    return (date, game, loc, team, opp, ml, None, spread, spread_odds, None, None, ou_line, ou_odds, None, None,
            pct, None, None, pts, total, "regular", at)


def _odds(spark, rows):
    return clean_odds(spark.createDataFrame(rows, ODDS_LINES), None, None)


def test_pairing_rules(spark):
    rows = [
        _row("21800001", "HOME", "A", "B", -150.0), _row("21800001.0", "away", "B", "A", 130.0, spread=5.0),
        _row("21800002", "neutral", "C", "D", -110.0), _row("21800002", "Away", "D", "C", -110.0),
        _row("21800003", "Home", "E", "F", -110.0),
        _row("21800004", "Home", "A", "B", -150.0), _row("21800004", "Home", "A", "B", -170.0, at=T1),
        _row("21800004", "Away", "B", "A", 140.0),
    ]
    games = g.pair_odds_sides(_odds(spark, rows)).orderBy("game_id").collect()
    assert [r.game_id for r in games] == ["0021800001", "0021800004"]
    # The later delivery of a re-sent line wins.
    assert games[1].pinnacle_ml_home == -170.0
    assert games[0].away_spread == 5.0


def test_vig_asymmetry(spark):
    df = spark.createDataFrame([("g", -110.0, None, -110.0, None, None, None)],
                               "game_id string, pinnacle_ml_home double, pinnacle_ml_away double, "
                               "home_spread_odds double, away_spread_odds double, home_ou_odds double, "
                               "away_ou_odds double")
    row = features.market_vig(df).first()
    assert row.vig_ml is None
    assert round(row.vig_spread, 5) == -0.47619
    assert row.vig_ou == -1.0


def test_labels_and_push_settlement(spark):
    df = spark.createDataFrame(
        [("g1", "2018-19", dt.date(2019, 1, 1), 105, 100, -5.0, 5.0, 205.0, -110.0, 100.0, -110.0, -110.0,
          -110.0, -110.0, "A", "B")],
        "game_id string, season string, game_date date, home_pts int, away_pts int, home_spread double, "
        "away_spread double, ou_line double, pinnacle_ml_home double, pinnacle_ml_away double, "
        "home_spread_odds double, away_spread_odds double, home_ou_odds double, away_ou_odds double, "
        "home_abbr string, away_abbr string")
    labelled = features.outcome_labels(df).first()
    assert (labelled.home_spread_cover, labelled.away_spread_cover) == (0, 0)
    assert (labelled.ou_over_win, labelled.ou_under_win) == (0, 0)
    ledger = {(r.bet_type, r.side): (r.result, r.profit) for r in settle_bets(df).collect()}
    assert ledger[("spread", "home")] == ("push", 0.0)
    assert ledger[("ou", "away")] == ("push", 0.0)
    assert ledger[("ml", "home")][0] == "win" and round(ledger[("ml", "home")][1], 4) == 90.9091
    assert ledger[("ml", "away")] == ("loss", -100.0)


def test_unknown_team_names(spark):
    rows = [_row("1", "Home", "Known", "Other ", -150.0), _row("1", "Away", "Other ", "Known", 130.0)]
    aliases = spark.createDataFrame([("Known", "KNO"), ("Other", "OTH")], "team_name string, team_abbr string")
    odds = _odds(spark, rows)
    names = {r.team_name: r.team_abbr for r in g.map_team_names(odds, aliases).collect()}
    assert names == {"Known": "KNO", "Other ": None}
    missing = g.unmapped_teams(g.pair_odds_sides(odds), aliases).collect()
    assert [(r.home_abbr, r.away_abbr) for r in missing] == [("KNO", None)]


def test_feed_points_used_when_box_missing(spark):
    games = spark.createDataFrame([("g1", 101, 99), ("g2", 90, 95)],
                                  "game_id string, home_feed_pts int, away_feed_pts int")
    paired = spark.createDataFrame([("g1", None, 98)], "game_id string, home_box_pts int, away_box_pts int")
    got = {r.game_id: (r.home_pts, r.away_pts) for r in features.final_scores(games, paired).collect()}
    assert got == {"g1": (101, 98), "g2": (90, 95)}


def test_bad_date_fails(spark):
    import pytest
    rows = [_row("1", "Home", "A", "B", -150.0, date="2019-13-45")]
    with pytest.raises(Exception):
        _odds(spark, rows).collect()


def test_games_table_has_every_game_once(spark, sf0001):
    from oddsframe.plans import etl_jobs

    full = etl_jobs.games_table_job(spark, sf0001)
    games = etl_jobs.pair_odds_sides_job(spark, sf0001)
    assert full.count() == full.select("game_id").distinct().count() == games.count()
    assert full.filter("estimated_pace is not null and home_off_rating is not null and home_rim_freq is not null").count() > 0
