"""Parsing of numbers delivered as text.

Feeds deliver numbers as text with junk such as '', 'nan', 'x', '1d' or a
leading space.  Only plain decimal notation is accepted, so values like
'nan' or 'Infinity' that a plain cast would take become NULL.  Each parser
is one SQL expression, so building a plan over many columns stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _number_sql(name: str) -> str:
    text = f"trim(CAST(`{name}` AS STRING))"
    return f"CASE WHEN {text} RLIKE '{NUMBER_PATTERN}' THEN try_cast({text} AS DOUBLE) END"


def parse_number(name: str) -> Column:
    """Trimmed text column to double; anything not a plain number is NULL."""
    return F.expr(_number_sql(name))


def parse_count(name: str) -> Column:
    """Trimmed text column to integer; '12.0' reads as 12, '12.5' and junk
    as NULL."""
    v = _number_sql(name)
    return F.expr(f"CASE WHEN ({v}) = floor({v}) THEN try_cast(({v}) AS INT) END")


def round_half_up(c, places: int) -> Column:
    """Round to a number of decimal places, halves away from zero."""
    return F.round(F.col(c) if isinstance(c, str) else c, places)
