"""The sportsbook odds feed: one row per game and side as delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from oddsframe.functions.ids import normalize_game_id, season_label
from oddsframe.operators.cleaning import cast_to_schema, trim_columns
from oddsframe.sources.schemas import ODDS_LINES

# Default window of ingest: the 2018-19 season, both ends inclusive.
ODDS_START = "2018-07-01"
ODDS_END = "2019-06-30"

# Raw feed column -> staged column (lower snake case).
ODDS_COLUMN_NAMES = {
    "Location": "location", "Team": "team", "OppTeam": "opp_team",
    "Pinnacle_ML": "pinnacle_ml", "Average_Line_ML": "average_line_ml",
    "Pinnacle_Line_Spread": "pinnacle_line_spread", "Pinnacle_Odds_Spread": "pinnacle_odds_spread",
    "Average_Line_Spread": "average_line_spread", "Average_Odds_Spread": "average_odds_spread",
    "Pinnacle_Line_OU": "pinnacle_line_ou", "Pinnacle_Odds_OU": "pinnacle_odds_ou",
    "Average_Line_OU": "average_line_ou", "Average_Odds_OU": "average_odds_ou",
    "PercentBet_ML": "percent_bet_ml", "PercentBet_Spread": "percent_bet_spread",
    "PercentBet_OU": "percent_bet_ou", "Pts": "pts", "Total": "total",
    "feed": "feed", "ingested_at": "ingested_at",
}

STAGED_ODDS_COLUMNS = ["game_date", "season", "game_id", "location", "side", "team", "opp_team",
                       *list(ODDS_COLUMN_NAMES.values())[3:]]


def _path_missing(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_odds_feeds(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Read the regular-season and playoff feeds that exist and union them by
    column name; fails when none of them exists.

    Parquet feeds are read with the declared schema; CSV feeds are read as
    text, their header names trimmed, then cast to the declared schema.
    """
    frames = []
    for path in paths:
        try:
            if fmt == "csv":
                raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
                frames.append(cast_to_schema(trim_columns(raw), ODDS_LINES))
            else:
                frames.append(spark.read.schema(ODDS_LINES).format(fmt).load(path))
        except AnalysisException as err:
            if not _path_missing(err):
                raise
    if not frames:
        raise FileNotFoundError(f"no odds feed found among {paths}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def strict_date(raw_col, fmt: str = "yyyy-MM-dd"):
    """Parse a date, failing the job on any non-null value that does not parse."""
    text = F.col(raw_col).cast("string") if isinstance(raw_col, str) else raw_col.cast("string")
    parsed = F.try_to_date(text, fmt)
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable odds date: "), text))).otherwise(parsed)


def side_of(location_col):
    """'home' or 'away' when the lower-cased location equals that word
    exactly (no trimming), else NULL (neutral sites, typos)."""
    loc = F.lower(F.col(location_col))
    return F.when(loc == "home", "home").when(loc == "away", "away")


def clean_odds(raw: DataFrame, start: str | None = ODDS_START, end: str | None = ODDS_END) -> DataFrame:
    """Typed team-side odds rows with padded game ids, dates and seasons.

    Rows outside ``[start, end]`` are dropped (no filter when both are
    None); repeated rows stay.  A Date that does not parse fails the job.
    """
    game_date = strict_date("Date")
    df = raw.select(
        game_date.alias("game_date"),
        normalize_game_id("GameId").alias("game_id"),
        side_of("Location").alias("side"),
        *[F.col(src).alias(dst) for src, dst in ODDS_COLUMN_NAMES.items()],
    ).withColumn("season", season_label("game_date"))
    if start is not None or end is not None:
        lo = F.lit(start or "0001-01-01").cast("date")
        hi = F.lit(end or "9999-12-31").cast("date")
        df = df.filter(F.col("game_date").between(lo, hi))
    return df.select(*STAGED_ODDS_COLUMNS)


# Order of deliveries for one (game, side): the latest ingested_at wins; rows
# tied on it are ranked by these columns (largest first, NULL last) so the
# choice is reproducible however the feed is split into batches.
TIE_BREAK = ["game_date", "location", "team", "opp_team", "pinnacle_ml", "average_line_ml",
             "pinnacle_line_spread", "pinnacle_odds_spread", "average_line_spread",
             "average_odds_spread", "pinnacle_line_ou", "pinnacle_odds_ou", "average_line_ou",
             "average_odds_ou", "percent_bet_ml", "percent_bet_spread", "percent_bet_ou", "pts",
             "total", "feed"]


def delivery_order(side: str | None = None):
    """Sort key of a delivery (greatest wins); with ``side`` it is NULL for
    rows of the other side, which ``max_by`` then skips."""
    key = F.struct(F.col("ingested_at"), *[F.col(c) for c in TIE_BREAK])
    return key if side is None else F.when(F.col("side") == side, key)


def current_odds(clean: DataFrame) -> DataFrame:
    """The current row per (game_id, side): the delivery with the greatest
    ingested_at wins (ties broken by ``TIE_BREAK``), so late re-sends never
    overwrite newer lines and exact repeats change nothing.  Rows without a
    side are ignored.

    One partial aggregation: each task keeps only its latest row per key
    before the shuffle, so repeated deliveries never cross the network.
    """
    keys = ["game_id", "side"]
    values = [c for c in clean.columns if c not in keys]
    latest = F.max_by(F.struct(*values), delivery_order()).alias("_row")
    return (clean.filter(F.col("side").isNotNull())
            .groupBy(*keys).agg(latest)
            .select(*keys, "_row.*"))
