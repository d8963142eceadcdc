"""Generic cleaning steps: column names, types and missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsframe.functions.numeric import parse_number

GAME_ID_ALIASES = ("gameid", "game_id", "game id", "game")


def trim_columns(df: DataFrame) -> DataFrame:
    """Trim spaces around header names."""
    return df.toDF(*[c.strip() for c in df.columns])


def find_game_id_column(df: DataFrame) -> str | None:
    """Name of the first column that holds a game id, or None."""
    for name in df.columns:
        if name.strip().lower() in GAME_ID_ALIASES:
            return name
    return None


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Keep the first of any columns whose names differ only by case."""
    seen, keep = set(), []
    for i, name in enumerate(df.columns):
        if name.lower() not in seen:
            seen.add(name.lower())
            keep.append(i)
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return positional.select(*[F.col(f"_c{i}").alias(df.columns[i]) for i in keep])


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name with its types; a value that does
    not convert and a column that is absent both become NULL."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def numbers_where_all_parse(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn text columns (all, unless some are named) into doubles where every
    value is a number; a column with any other value stays text.

    Missing, blank and 'nan' values do not count against a column.  One pass
    over the rows judges all columns; a column without values becomes numeric."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and (columns is None or f.name in columns)]
    if not text:
        return df
    other = df.agg(*[
        F.count_if(parse_number(c).isNull() & ~F.lower(F.trim(F.col(f"`{c}`"))).isin("", "nan")).alias(f"_{i}")
        for i, c in enumerate(text)]).first()
    return df.withColumns({c: parse_number(c) for c, n in zip(text, other) if not n})
