"""Line-up absences on a few hand-made shots."""

from __future__ import annotations

import datetime

from oddsframe.operators.lineups import lineup_absences


def test_absent_players_and_ties(spark):
    day = datetime.date(2020, 1, 1)
    shots = [("g1", "t", "a", 0)] * 2 + [("g1", "t", "b", 0)] * 2 + [("g1", "t", "c", 0)]
    shots += [("g2", "t", "c", 1), ("g2", "t", "0", 1), ("g3", "t", "d", 2), ("g4", "t", "0", 3)]
    rows = [(g, t, p, day + datetime.timedelta(days=d)) for g, t, p, d in shots]
    found = {r["game_id"]: r for r in lineup_absences(
        spark.createDataFrame(rows, "game_id string, team_id string, player_id string, game_date date")).collect()}
    assert set(found) == {"g1", "g2", "g3"}
    assert found["g1"][3:] == (0, None, 0, None, None)
    assert found["g2"][3:] == (1, 0.2, 2, "a", 0.4)
    assert found["g3"][3:] == (2, 0.0, 3, "a", 2 / 6)
