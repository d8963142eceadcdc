"""The box-score feed: one row per game and team, every value as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.functions.ids import normalize_game_id
from oddsframe.functions.numeric import parse_count, parse_number
from oddsframe.sources.schemas import BOX_SCORE_COLUMNS

# Default window of ingest, both ends inclusive.
BOX_START = "2018-10-01"
BOX_END = "2019-06-30"

COUNT_COLUMNS = (["pts_qtr1", "pts_qtr2", "pts_qtr3", "pts_qtr4"]
                 + [f"pts_ot{i}" for i in range(1, 11)] + ["pts"])
SHARE_COLUMNS = ["fg_pct", "ft_pct", "fg3_pct"]
STAT_COUNTS = ["ast", "reb", "tov"]

STAGED_BOX_COLUMNS = (["game_date", "game_sequence", "game_id", "team_id", "team_abbr",
                       "team_city", "team_record"] + COUNT_COLUMNS + SHARE_COLUMNS + STAT_COUNTS)


def positional(raw: DataFrame) -> DataFrame:
    """Bind the 28 feed columns by position, whatever the header says."""
    if len(raw.columns) != len(BOX_SCORE_COLUMNS):
        raise ValueError(f"box-score feed has {len(raw.columns)} columns, expected {len(BOX_SCORE_COLUMNS)}")
    return raw.toDF(*BOX_SCORE_COLUMNS).select(
        *[F.col(c).cast("string").alias(c) for c in BOX_SCORE_COLUMNS])


def parse_box_scores(raw: DataFrame) -> DataFrame:
    """Typed box-score rows: numbers parsed (junk -> NULL, '12.0' -> 12,
    fractional counts -> NULL), date from the first ten characters."""
    df = positional(raw)
    counts = {c.lower(): parse_count(c) for c in BOX_SCORE_COLUMNS
              if c.lower() in COUNT_COLUMNS + STAT_COUNTS}
    shares = {c.lower(): parse_number(c) for c in BOX_SCORE_COLUMNS if c.lower() in SHARE_COLUMNS}
    return df.select(
        F.try_to_date(F.substring("GAME_DATE_EST", 1, 10), "yyyy-MM-dd").alias("game_date"),
        parse_count("GAME_SEQUENCE").alias("game_sequence"),
        normalize_game_id("GAME_ID").alias("game_id"),
        F.col("TEAM_ID").alias("team_id"),
        F.col("TEAM_ABBREVIATION").alias("team_abbr"),
        F.col("TEAM_CITY_NAME").alias("team_city"),
        F.col("TEAM_WINS_LOSSES").alias("team_record"),
        *[expr.alias(name) for name, expr in {**counts, **shares}.items()],
    ).select(*STAGED_BOX_COLUMNS)


def clean_box_scores(raw: DataFrame, start: str | None = BOX_START, end: str | None = BOX_END) -> DataFrame:
    """Typed rows with a team code and points, within ``[start, end]`` when
    given (NULL dates fall outside any range).  Exact repeats stay."""
    df = parse_box_scores(raw).filter(F.col("team_abbr").isNotNull() & F.col("pts").isNotNull())
    if start is not None or end is not None:
        lo = F.lit(start or "0001-01-01").cast("date")
        hi = F.lit(end or "9999-12-31").cast("date")
        df = df.filter(F.col("game_date").between(lo, hi))
    return df


def box_rows(raw: DataFrame) -> DataFrame:
    """All-dates box-score rows with exact repeats removed: the form the
    game-pairing operators match against.

    The feed's rows of one game and team are copies, so those two columns tell
    repeats apart and a plan reads only the others that it uses."""
    return clean_box_scores(raw.dropDuplicates(["GAME_ID", "TEAM_ID"]), None, None)
