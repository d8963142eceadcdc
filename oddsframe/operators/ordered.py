"""Ordered scans (running sums and peaks) that stay
parallel when a few keys hold most of the rows.

A window partitioned by a key with few values (a market, a strategy, one
global order) puts every row of that key into a single task.  These scans
run in two levels instead:

1. ``repartitionByRange`` over (keys, order) cuts the rows into balanced,
   contiguous ranges, one per partition, even when one key holds a third
   of the table; each partition is sorted and scanned locally (vectorised
   pandas over the partition).
2. Only the first and last key of a partition can continue into a
   neighbour, so a summary of those edge keys (a few rows per partition)
   gives each partition the carry it needs from earlier or later ones.
   The carry table has at most two rows per partition, a proven bound, so
   it is broadcast back.

The scanned rows are checkpointed once, so the summary and the rows it is
joined back to always come from the same cut.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsframe.session import ensure_checkpoint_dir, ship_by_value

PART = "_part"


def default_parts(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def _as_cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _ranged(df: DataFrame, keys: list[str], order, parts: int) -> DataFrame:
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + _as_cols(order)
    return df.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols)


def _materialize(local: DataFrame) -> DataFrame:
    """Write the locally scanned rows once to the shared checkpoint folder.

    The range bounds come from sampling, so two evaluations of the same
    plan could cut the rows differently; the summary and the join back
    must see the same cut.  A reliable checkpoint fixes it and also spares
    recomputing the scan when an executor is lost."""
    ensure_checkpoint_dir(local.sparkSession)
    return local.checkpoint(eager=True)


def _key_runs(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Integer id of each row's key run (rows arrive sorted by key); missing
    values of a key column equal each other."""
    changed = np.zeros(len(pdf), bool)
    for k in keys:
        now, before = pdf[k], pdf[k].shift()
        changed |= ((now != before) & ~(now.isna() & before.isna())).to_numpy(bool)
    changed[0] = False
    return changed.cumsum()


def _same_key(a: pd.Series, b: pd.Series, keys: list[str]) -> bool:
    return all((pd.isna(a[k]) and pd.isna(b[k])) or a[k] == b[k] for k in keys)


def _key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    conds = [left[k].eqNullSafe(right[f"_k_{k}"]) for k in keys] + [left[PART] == right[f"_k_{PART}"]]
    return reduce(lambda a, b: a & b, conds)


def _join_carry(local: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    renamed = carry.select(*[F.col(k).alias(f"_k_{k}") for k in keys + [PART]],
                           *[c for c in carry.columns if c not in keys + [PART]])
    joined = local.join(F.broadcast(renamed), _key_match(local, renamed, keys), "left")
    return joined.drop(*[f"_k_{k}" for k in keys + [PART]])


def running_totals(df: DataFrame, keys: list[str], order, sums: dict[str, str],
                   peak: tuple[str, str] | None = None, parts: int | None = None) -> DataFrame:
    """Add inclusive running sums per key in a total order.

    ``sums`` maps output column -> input column (NULL counts as 0).
    ``peak=(out, running_col)`` adds the running maximum of one running sum,
    starting at the first row's value.  ``order`` must make rows unique
    within a key.
    """
    parts = parts or default_parts(df)
    in_schema = df.schema
    out_fields = [T.StructField(PART, T.IntegerType())] + [T.StructField(o, T.DoubleType()) for o in sums]
    if peak:
        out_fields.append(T.StructField(peak[0], T.DoubleType()))
    schema = T.StructType(in_schema.fields + out_fields)
    sum_items = list(sums.items())

    def scan(batches):
        """Batch by batch; only the last row is carried from one to the next."""
        last = None
        for pdf in batches:
            if not len(pdf):
                continue
            run = _key_runs(pdf, keys)
            goes_on = (run == 0) & (last is not None and _same_key(last, pdf.iloc[0], keys))
            pdf[PART] = np.int32(TaskContext.get().partitionId())
            for out, src in sum_items:
                values = pd.to_numeric(pdf[src], errors="coerce").fillna(0.0).astype("float64")
                pdf[out] = values.groupby(run).cumsum() + (goes_on * last[out] if last is not None else 0.0)
            if peak:
                top = pdf[peak[1]].groupby(run).cummax()
                pdf[peak[0]] = np.where(goes_on, np.maximum(top, last[peak[0]]), top) if last is not None else top
            last = pdf.iloc[-1]
            yield pdf

    local = _materialize(_ranged(df, keys, order, parts).mapInPandas(scan, schema))

    aggs = [F.sum(F.coalesce(F.col(src).cast("double"), F.lit(0.0))).alias(f"_tot_{out}")
            for out, src in sum_items]
    if peak:
        aggs.append(F.max(peak[0]).alias("_lmax"))
    summary = local.groupBy(*keys, PART).agg(*aggs)
    before = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, PART, *([F.col("_lmax")] if peak else []),
        F.count(F.lit(1)).over(before).alias("_prev_parts"),
        *[F.sum(f"_tot_{out}").over(before).alias(f"_off_{out}") for out, _ in sum_items])
    if peak:
        peak_src = next(out for out, _ in sum_items if out == peak[1])
        carry = carry.withColumn("_pk", F.coalesce(F.col(f"_off_{peak_src}"), F.lit(0.0)) + F.col("_lmax")).withColumn(
            "_prev_peak", F.max("_pk").over(before))
    carry = carry.filter(F.col("_prev_parts") > 0).drop("_prev_parts", "_lmax", "_pk")

    out = _join_carry(local, carry, keys)
    fixes = {o: F.col(o) + F.coalesce(F.col(f"_off_{o}"), F.lit(0.0)) for o, _ in sum_items}
    if peak:
        off = F.coalesce(F.col(f"_off_{peak[1]}"), F.lit(0.0))
        fixes[peak[0]] = F.when(F.col("_prev_peak").isNull(), F.col(peak[0]) + off).otherwise(
            F.greatest(F.col("_prev_peak"), F.col(peak[0]) + off))
    out = out.withColumns(fixes)
    return out.select(*in_schema.names, *sums, *([peak[0]] if peak else []))


def fill_gaps(df: DataFrame, keys: list[str], order, cols: list[str]) -> DataFrame:
    """Fill NULLs of ``cols`` within each key: first from the latest earlier
    non-null value, else from the earliest later one; known values stay.

    A plain window: for keys of bounded size, such as the bets of one game."""
    upto = (Window.unboundedPreceding, 0)
    forward = Window.partitionBy(*keys).orderBy(*_as_cols(order)).rowsBetween(*upto)
    backward = Window.partitionBy(*keys).orderBy(*[c.desc() for c in _as_cols(order)]).rowsBetween(*upto)
    return df.withColumns({
        c: F.coalesce(F.last(c, ignorenulls=True).over(forward), F.last(c, ignorenulls=True).over(backward)) for c in cols})


# The local scans run in Python workers; ship this module's code with them.
ship_by_value(sys.modules[__name__])
