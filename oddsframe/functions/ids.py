"""Identifier and calendar expressions shared by every feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GAME_ID_WIDTH = 10
# A season starts on 1 July: months before July belong to the season that
# began the previous calendar year.
SEASON_START_MONTH = 7


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_game_id(c) -> Column:
    """Game id as padded text: every literal '.0' removed, then left-padded
    with zeros to 10 characters. Longer ids are never truncated."""
    s = F.replace(_col(c).cast("string"), F.lit(".0"), F.lit(""))
    return F.lpad(s, F.greatest(F.length(s), F.lit(GAME_ID_WIDTH)), F.lit("0"))


def season_start_year(date_col) -> Column:
    d = _col(date_col)
    return F.year(d) - F.when(F.month(d) >= SEASON_START_MONTH, 0).otherwise(1)


def season_label(date_col) -> Column:
    """Season label 'YYYY-YY' of a date, e.g. 2019-06-30 -> '2018-19'."""
    y = season_start_year(date_col)
    return F.concat(y.cast("string"), F.lit("-"), F.right((y + 1).cast("string"), F.lit(2)))
