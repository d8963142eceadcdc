"""Feed reads: CSV feeds bound by trimmed header names, unions by name,
missing feeds, and the absent shot feed."""

from __future__ import annotations

import os
import tempfile

import pytest

from oddsframe.sources.odds import clean_odds, read_odds_feeds
from oddsframe.sources.shots import clean_shots, read_shot_feed

HEADER = (" Date,GameId , Location,Team,OppTeam,Pinnacle_ML,Pts,Total,feed,ingested_at")


def _csv(folder, name, rows):
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.write(HEADER + "\n")
        for row in rows:
            out.write(row + "\n")
    return path


def test_csv_feeds_union_by_trimmed_name(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    regular = _csv(folder, "regular.csv", ["2018-11-01,21800001,Home,A,B,-150,101,200,regular,2018-11-02 10:00:00"])
    playoff = _csv(folder, "playoff.csv", ["2019-05-01,41800001.0,Away,B,A,130,99,200,playoff,2019-05-02 10:00:00"])
    raw = read_odds_feeds(spark, [regular, os.path.join(folder, "absent.csv"), playoff], fmt="csv")
    rows = sorted(clean_odds(raw).collect(), key=lambda r: r.game_id)
    assert [r.game_id for r in rows] == ["0021800001", "0041800001"]
    assert rows[0].pinnacle_ml == -150.0 and rows[1].side == "away" and rows[0].season == "2018-19"


def test_no_feed_fails(spark):
    with pytest.raises(FileNotFoundError):
        read_odds_feeds(spark, ["/nonexistent/a.parquet", "/nonexistent/b.parquet"])


def test_absent_shot_feed_is_empty(spark):
    shots = clean_shots(read_shot_feed(spark, "/nonexistent/shot_log.parquet"))
    assert shots.count() == 0
    assert shots.columns[:3] == ["game_id", "game_date", "team_id"]
