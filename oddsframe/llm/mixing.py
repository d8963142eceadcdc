"""Mixing sources to target weights by entropy balancing.

Every document gets a rate between 0 and ``most`` copies that stays as close
as possible, in entropy, to taking it once, while the words of each source add
up to its target.  The solution tilts the odds of a document exponentially in
its size; the one multiplier per source comes from Newton's method on the
convex dual.  Rates are then rounded to whole copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsframe.llm.ranking import number_rows

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of blank-separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all sizes.  No target exceeds ``most`` times its source;
    what is over goes to the others by weight until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    limited = weighted.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # Sources reach their limits in the order of limit to weight.  Were those up
    # to a row at their limits, ``level`` would be the amount per weight for the rest.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    levels = limited.withColumns({
        "before": F.coalesce(F.sum("limit").over(upto), F.lit(0.0)),
        "rest": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0)),
        "total": F.sum("source_size").over(everything) * F.lit(float(share)),
    }).withColumn("level", (F.col("total") - F.col("before")) / F.col("rest"))
    # The first row that stays under its limit at its level sets it for all.
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    return levels.withColumn("common", open_level["level"]).select(
        "source", "source_size",
        F.when(F.col("common").isNull(), F.col("limit")).otherwise(F.least(F.col("limit"), F.col("common") * F.col("weight"))).alias("target"))


def balance(sizes: np.ndarray, counts: np.ndarray, target: float, most: float) -> np.ndarray:
    """Rates of documents of the given sizes whose expected words meet the target.

    The dual is convex with one multiplier; Newton steps that leave the bracket
    of the root are replaced by halving it.
    """
    words = sizes * counts
    if target >= most * words.sum():
        return np.full(len(sizes), float(most))
    if target <= 0:
        return np.zeros(len(sizes))
    feature = sizes / (words.sum() / counts.sum())
    base = np.log(1.0 / (most - 1.0)) if most > 1 else 20.0
    low, high, tilt = -1.0, 1.0, 0.0

    def rates(x: float) -> np.ndarray:
        return most / (1.0 + np.exp(-np.clip(base + x * feature, -500, 500)))

    while words @ rates(low) > target:
        low *= 2
    while words @ rates(high) < target:
        high *= 2
    for _ in range(200):
        rate = rates(tilt)
        gap = words @ rate - target
        if abs(gap) <= 1e-9 * target:
            break
        low, high = (tilt, high) if gap < 0 else (low, tilt)
        slope = (words * feature) @ (rate * (1 - rate / most))
        step = tilt - gap / slope if slope > 0 else np.inf
        tilt = step if low < step < high else (low + high) / 2
    return rates(tilt)


def round_copies(sizes: np.ndarray, counts: np.ndarray, rates: np.ndarray, most: int) -> np.ndarray:
    """Whole copies of all documents of each size together, near their rates.

    Runs from long to short documents and carries what rounding left over, so
    that the words of a source miss its target by about its shortest document.
    """
    copies, owed = np.zeros(len(sizes), np.int64), 0.0
    for i in np.argsort(-sizes, kind="stable"):
        if sizes[i] > 0:
            due = counts[i] * rates[i] + owed / sizes[i]
            copies[i] = min(max(round(due), 0), most * counts[i])
            owed = (due - copies[i]) * sizes[i]
        else:
            copies[i] = counts[i]
    return copies


def mix_sources(docs: DataFrame, targets: DataFrame, order: list[str], most: int = 2) -> DataFrame:
    """Add ``copies`` to rows of ``docs``, which have a source and a size.

    ``targets`` gives each source's ``target`` in the unit of ``size``.  Null is
    a source like others.  Documents of size zero are taken once.  Which of
    equally long documents get an extra copy follows from a hash of the ``order``
    columns, so reruns agree.  The solver sees one row for each size that occurs in a
    source, never the documents.
    """
    cells = docs.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    goals = targets.select(F.col("source").alias("_s"), "target")
    goals = cells.join(goals, cells["source"].eqNullSafe(goals["_s"])).drop("_s")

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ascending=False, ignore_index=True)
        sizes, counts = rows["size"].to_numpy(float), rows["n"].to_numpy(np.int64)
        rates = balance(sizes, counts, float(rows["target"][0]), most) if sizes.any() else np.ones(len(sizes))
        return rows.assign(total=round_copies(sizes, counts, rates, most))[["source", "size", "n", "total"]]

    solved = goals.groupBy("source").applyInPandas(solve, "source string, size long, n long, total long")
    solved = solved.select(F.col("source").alias("_s"), F.col("size").alias("_z"), "n", "total")
    ranked = number_rows(docs, ["source", "size"], order, "_rank")
    joined = ranked.join(solved, ranked["source"].eqNullSafe(solved["_s"]) & (ranked["size"] == solved["_z"]))
    each = F.floor(F.col("total") / F.col("n"))
    return joined.select(
        *docs.columns, (each + (F.col("_rank") < F.col("total") - each * F.col("n")).cast("int")).cast("int").alias("copies"))
