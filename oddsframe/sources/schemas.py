"""Explicit schemas of the raw feeds, so no read ever infers types."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B, TS = (T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(),
                     T.BooleanType(), T.TimestampType())


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ODDS_NUMERIC = [
    "Pinnacle_ML", "Average_Line_ML", "Pinnacle_Line_Spread", "Pinnacle_Odds_Spread",
    "Average_Line_Spread", "Average_Odds_Spread", "Pinnacle_Line_OU", "Pinnacle_Odds_OU",
    "Average_Line_OU", "Average_Odds_OU", "PercentBet_ML", "PercentBet_Spread", "PercentBet_OU",
]

ODDS_LINES = _struct(
    [("Date", S), ("GameId", S), ("Location", S), ("Team", S), ("OppTeam", S)]
    + [(name, D) for name in ODDS_NUMERIC]
    + [("Pts", I), ("Total", I), ("feed", S), ("ingested_at", TS)]
)

# The box-score feed has 28 columns in a fixed order; every value is text.
BOX_SCORE_COLUMNS = (
    ["GAME_DATE_EST", "GAME_SEQUENCE", "GAME_ID", "TEAM_ID", "TEAM_ABBREVIATION",
     "TEAM_CITY_NAME", "TEAM_WINS_LOSSES", "PTS_QTR1", "PTS_QTR2", "PTS_QTR3", "PTS_QTR4"]
    + [f"PTS_OT{i}" for i in range(1, 11)]
    + ["PTS", "FG_PCT", "FT_PCT", "FG3_PCT", "AST", "REB", "TOV"]
)
BOX_SCORES = _struct([(name, S) for name in BOX_SCORE_COLUMNS])

SHOT_LOG = _struct([
    ("GAME_ID", S), ("GAME_DATE", S), ("TEAM_ID", S), ("PLAYER_ID", S), ("PLAYER_NAME", S),
    ("GAME_EVENT_ID", I), ("PERIOD", I), ("MINUTES_REMAINING", I), ("SECONDS_REMAINING", I),
    ("ACTION_TYPE", S), ("SHOT_TYPE", S), ("SHOT_MADE", B), ("SHOT_DISTANCE", D),
    ("LOC_X", D), ("LOC_Y", D),
])

TEAM_ALIASES = _struct([("team_name", S), ("team_abbr", S)])

WAGERS = _struct([
    ("bet_id", L), ("placed_at", TS), ("game_id", S), ("team", S), ("outcome", S),
    ("open_odds", D), ("close_odds", D), ("moneyline", D),
])

PUBLIC_SPLITS = _struct([("game_id", S), ("team", S), ("public_pct", D), ("captured_at", TS)])

GAME_PREDICTIONS = _struct([
    ("date", T.DateType()), ("game_id", S), ("team", S), ("moneyline", D),
    ("model_prob", D), ("actual_outcome", I),
])

BET_REQUESTS = _struct([("request_id", L), ("received_at", TS), ("endpoint", S), ("body", S)])

FEEDS = {
    "odds_lines": ODDS_LINES,
    "box_scores": BOX_SCORES,
    "shot_log": SHOT_LOG,
    "team_aliases": TEAM_ALIASES,
    "wagers": WAGERS,
    "public_splits": PUBLIC_SPLITS,
    "game_predictions": GAME_PREDICTIONS,
    "bet_requests": BET_REQUESTS,
}
