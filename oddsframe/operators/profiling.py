"""Descriptive statistics: column profiles, class balance, histograms,
density curves, box-plot statistics and approximate quantiles."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Intervals that each pass counts around every wanted rank.
QUANTILE_BINS = 1000


def _order_statistics(values: DataFrame, wanted: dict) -> dict:
    """The value at each wanted rank: {group: {rank: value}}.

    ``wanted`` has for each group its lowest and highest value and its ranks.  One
    pass counts the values in even intervals between the two and keeps those that
    hold a wanted rank; the next pass looks only at these.  An interval whose
    lowest and highest value are equal is settled."""
    spark, group_type = values.sparkSession, values.schema["_g"].dataType
    # (group, lowest, highest, values below) -> ranks inside.
    open_intervals = {(g, lo, hi, 0): ranks for g, (lo, hi, ranks) in wanted.items()}
    found: dict = {g: {} for g in wanted}
    schema = T.StructType([T.StructField("_i", T.IntegerType()), T.StructField("_k", group_type),
                           T.StructField("_lo", T.DoubleType()), T.StructField("_hi", T.DoubleType())])
    while True:
        for (g, lo, hi, _), ranks in open_intervals.items():
            if lo == hi:
                found[g].update(dict.fromkeys(ranks, lo))
        left = [(key, ranks) for key, ranks in open_intervals.items() if key[1] < key[2]]
        if not left:
            return found
        table = spark.createDataFrame([(i, g, lo, hi) for i, ((g, lo, hi, _), _) in enumerate(left)], schema)
        v, lo, hi = F.col("_v"), F.col("_lo"), F.col("_hi")
        # Halved, so that the distance of two large values stays finite.
        place = F.least(F.floor((v / 2 - lo / 2) / (hi / 2 - lo / 2) * QUANTILE_BINS), F.lit(QUANTILE_BINS - 1))
        inside = values.join(F.broadcast(table), F.col("_g").eqNullSafe(F.col("_k")) & v.between(lo, hi))
        bins: dict[int, list] = {}
        for row in inside.groupBy("_i", place.alias("_b")).agg(F.count(F.lit(1)), F.min("_v"), F.max("_v")).collect():
            bins.setdefault(row[0], []).append(row[1:])
        open_intervals = {}
        for i, ((g, _, _, below), ranks) in enumerate(left):
            for _, count, low, high in sorted(bins[i]):
                here = [r for r in ranks if below <= r < below + count]
                if here:
                    open_intervals[g, low, high, below] = here
                below += count


def exact_quantiles(values: DataFrame, group: str, value: str,
                    probs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Exact quantiles of ``value`` per ``group``, interpolated linearly
    between order statistics (rank ``q*(n-1)``), without sorting.

    A few aggregate passes narrow down where each rank lies, so pass values
    that are cheap to read again.  Groups are few (columns, outcomes): each
    costs some thousand counts on the driver.  Returns ``group``, ``n`` and one
    column ``q<i>`` per probability."""
    v = values.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    sizes, wanted = {}, {}
    for g, n, lo, hi in v.groupBy("_g").agg(F.count(F.lit(1)), F.min("_v"), F.max("_v")).collect():
        ranks = {min(math.floor((n - 1) * q) + step, n - 1) for q in probs for step in (0, 1)}
        sizes[g], wanted[g] = n, (lo, hi, sorted(ranks))
    found, rows = _order_statistics(v, wanted), []
    for g, n in sizes.items():
        row = [g, n]
        for q in probs:
            k = math.floor((n - 1) * q)
            low, high = found[g][k], found[g][min(k + 1, n - 1)]
            row.append(low if low == high else low + ((n - 1) * q - k) * (high - low))
        rows.append(tuple(row))
    fields = [T.StructField(group, values.schema[group].dataType), T.StructField("n", T.LongType())]
    return values.sparkSession.createDataFrame(
        rows, T.StructType(fields + [T.StructField(f"q{i}", T.DoubleType()) for i in range(len(probs))]))


def exact_median(df: DataFrame, col: str):
    """Exact median of a column (mean of the two middle values for an even
    count) as a scalar, computed by ``exact_quantiles``; None when the
    column has no values."""
    one = df.select(F.lit(0).alias("_g"), F.col(col).alias("_x"))
    row = exact_quantiles(one, "_g", "_x", (0.5,)).first()
    return None if row is None else row["q0"]


PROFILE_COLUMNS = ["column_name", "data_type", "non_null", "mean", "std", "min", "p25", "p50", "p75",
                   "max", "distinct", "top", "top_freq"]


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: type and non-null count; mean, sample deviation,
    min, interpolated quartiles and max for numbers; distinct count, most
    frequent value (smallest on ties) and its count for text; distinct
    count only for other types.

    Numbers take one global aggregate pass.  Text columns are unpivoted to
    (column, value) pairs and counted with partial aggregation, so only
    distinct values per task reach the shuffle."""
    spark = df.sparkSession
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    other = [f.name for f in fields if f.name not in numeric + text]

    aggs = [F.count(F.col(f.name)).alias(f"nn_{f.name}") for f in fields]
    for c in numeric:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"mean_{c}"), F.stddev_samp(v).alias(f"std_{c}"),
                 F.min(v).alias(f"min_{c}"), F.max(v).alias(f"max_{c}")]
    aggs += [F.count_distinct(F.col(c)).alias(f"nd_{c}") for c in other]
    stats = df.agg(*aggs)

    null_d, null_s, null_l = (F.lit(None).cast("double"), F.lit(None).cast("string"),
                              F.lit(None).cast("long"))
    rows = []
    for f in fields:
        c = f.name
        base = [F.lit(c).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"nn_{c}").cast("long").alias("non_null")]
        if c in numeric:
            nums = [F.col(f"mean_{c}"), F.col(f"std_{c}"), F.col(f"min_{c}"), null_d, null_d, null_d,
                    F.col(f"max_{c}")]
            rest = [null_l, null_s, null_l]
        else:
            nums = [null_d] * 7
            rest = [F.col(f"nd_{c}").cast("long") if c in other else null_l, null_s, null_l]
        names = ["mean", "std", "min", "p25", "p50", "p75", "max", "distinct", "top", "top_freq"]
        rows.append(F.struct(*base, *[e.alias(n) for e, n in zip(nums + rest, names)]))
    profiled = stats.select(F.inline(F.array(*rows)))

    if numeric:
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in numeric]))
            .alias("p")).select("p.*")
        quart = exact_quantiles(pairs, "column_name", "value").select(
            "column_name", F.col("q0").alias("q_p25"), F.col("q1").alias("q_p50"), F.col("q2").alias("q_p75"))
        profiled = profiled.join(F.broadcast(quart), "column_name", "left").select(
            *[F.coalesce(F.col(n), F.col(f"q_{n}")).alias(n) if n in ("p25", "p50", "p75") else F.col(n)
              for n in PROFILE_COLUMNS])

    if text:
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text])).alias("p")
        ).select("p.*").filter(F.col("value").isNotNull())
        freq = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        tops = freq.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("t_distinct"),
            F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("t_top"),
            F.max("n").alias("t_freq"))
        profiled = profiled.join(F.broadcast(tops), "column_name", "left").select(
            *[F.coalesce(F.col(n), F.col(t)).alias(n) if t else F.col(n)
              for n, t in [(n, {"distinct": "t_distinct", "top": "t_top", "top_freq": "t_freq"}.get(n))
                           for n in PROFILE_COLUMNS]])
    return profiled.select(*PROFILE_COLUMNS)


def class_balance(df: DataFrame, col: str) -> DataFrame:
    """Rows and share per value of ``col`` (NULL is its own value)."""
    counts = df.groupBy(F.col(col)).agg(F.count(F.lit(1)).alias("rows"))
    # The window spans the aggregated result: one row per distinct value.
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def equal_width_histogram(values: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width histograms of (measure, value) pairs.

    Per measure, bins run from its min to its max (widened by 0.5 on both
    sides when they are equal); bin i covers [lo + i*w, lo + (i+1)*w) and
    the last bin also holds the max.  Every bin appears, empty ones with 0.
    The per-measure bounds are one row per measure, joined back by
    broadcast."""
    spark = values.sparkSession
    v = values.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    bounds = v.groupBy("measure").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    nbins = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(int(n)).alias("n")) for m, n in bins.items()])))
    bounds = bounds.join(F.broadcast(nbins), "measure").select(
        "measure", "n",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / F.col("n"))
    lo, w, n, x = F.col("lo"), F.col("w"), F.col("n"), F.col("value")
    guess = F.floor((x - lo) / w).cast("int")
    # Step the guess by one where rounding put it across an edge.
    fixed = (F.when(x < lo + guess * w, guess - 1)
             .when(x >= lo + (guess + 1) * w, guess + 1).otherwise(guess))
    binned = v.join(F.broadcast(bounds), "measure").select(
        "measure", F.least(F.greatest(fixed, F.lit(0)), n - 1).alias("bin"))
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("measure", "lo", "w", F.explode(F.sequence(F.lit(0), n - 1)).alias("bin"))
    return (grid.join(counts, ["measure", "bin"], "left")
            .select("measure", F.col("bin").cast("int"),
                    (lo + F.col("bin") * w).alias("bin_lo"), (lo + (F.col("bin") + 1) * w).alias("bin_hi"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


# Terms of the series that stands for the values of a cell; with cells as wide as
# the bandwidth, what is left out is below rounding.
DENSITY_TERMS = 22


def density_curve(values: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``col`` on an even grid from its min to its
    max, with Scott's bandwidth ``s * n**(-1/5)``; NULL when the bandwidth
    is 0 or undefined.

    One pass sums the powers of each value's distance from the middle of its
    cell.  Seen from any point, the kernels of a cell's values add up to a series in
    these sums (Hermite polynomials), so values never meet the grid.  Cells are
    as wide as the bandwidth: their number grows far more slowly than the values'."""
    spark = values.sparkSession
    schema = "point int, x double, density double"
    v = values.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    n, s, lo, hi = v.agg(F.count(F.lit(1)), F.stddev_samp("v"), F.min("v"), F.max("v")).first()
    if n == 0:
        return spark.createDataFrame([], schema)
    grid = [lo + i * (hi - lo) / (points - 1) for i in range(points)]
    h = s * n ** (-0.2) if s is not None and not math.isnan(s) else None
    if not h:
        return spark.createDataFrame([(i, x, None) for i, x in enumerate(grid)], schema)
    cell = F.floor((F.col("v") - lo) / h)
    away = (F.col("v") - lo) / h - cell - 0.5
    sums = v.select(cell.alias("cell"), away.alias("u")).groupBy("cell").agg(
        *[F.sum(F.pow("u", F.lit(k)) / float(math.factorial(k))) for k in range(DENSITY_TERMS)]).collect()
    cells = np.array([row["cell"] for row in sums], float)
    moments = np.array([row[1:] for row in sums], float).T
    density = []
    for x in grid:
        t = (x - lo) / h - cells - 0.5
        before, now, total = np.zeros_like(t), np.ones_like(t), np.zeros_like(t)
        for k, moment in enumerate(moments):
            total += now * moment
            before, now = now, t * now - k * before
        density.append(float((np.exp(-t * t / 2) * total).sum() / (n * h * math.sqrt(2 * math.pi))))
    return spark.createDataFrame(list(zip(range(points), grid, density)), schema)


def box_stats(values: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles (interpolated), whiskers at 1.5 IQR and outlier counts of
    ``value`` per ``by``.

    The quartiles come from ``exact_quantiles`` (no sort); the fences, one row per group, go back to the values by a
    size-checked broadcast join."""
    from oddsframe.operators.joins import lookup_join

    q = exact_quantiles(values, by, value).select(
        by, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(by, (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    x = F.col(value)
    whiskers = lookup_join(values, fences, by, "inner").groupBy(by).agg(
        F.min(F.when(x >= F.col("_lo"), x)).alias("whisker_lo"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("whisker_hi"),
        F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("outliers"))
    return q.join(whiskers, by, "inner").select(by, "n", "q1", "median", "q3", "whisker_lo",
                                               "whisker_hi", "outliers")


def approx_quantiles(df: DataFrame, value: str, by: str,
                     probs: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9),
                     accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate quantiles of ``value`` per ``by``
    (rank error at most n/accuracy), from mergeable per-task sketches."""
    names = {0.1: "p10", 0.25: "p25", 0.5: "p50", 0.75: "p75", 0.9: "p90"}
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    out = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(by, "n", *[F.col("_q")[i].cast("double").alias(names.get(p, f"p{int(p * 100)}"))
                                 for i, p in enumerate(probs)])
