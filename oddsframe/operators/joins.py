"""Joins to small lookup tables with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables above this many rows are joined by shuffle, not broadcast.
BROADCAST_MAX_ROWS = 100_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; reads no more than
    ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A lookup ready to join: marked for broadcast when its size is proven
    small (at most ``max_rows + 1`` rows are read to prove it), otherwise
    returned unmarked, so the planner shuffles both sides instead."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def lookup_join(df: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS, checked: bool = False) -> DataFrame:
    """Join a fact table to a lookup, broadcasting the lookup when its size
    is proven under ``max_rows`` and shuffling both sides otherwise.
    ``checked=True`` means the caller already ran ``checked_broadcast``."""
    return df.join(lookup if checked else checked_broadcast(lookup, max_rows), on, how)
