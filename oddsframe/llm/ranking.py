"""Gapless numbering of rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0, in an order fixed by ``order``.

    A group of n rows is cut by hash into about sqrt(n) cells of about sqrt(n)
    rows.  Rows are numbered inside their cell and shifted by the sizes of the
    cells before it, so no task sorts a whole group and the numbers do not
    depend on how the rows were partitioned.  Rows that agree in every
    ``order`` column share a cell.
    """
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(group)], "_n")
    match = [F.col(k).eqNullSafe(F.col(f"_g{i}")) for i, k in enumerate(group)]
    cell = F.pmod(F.xxhash64(*order), F.ceil(F.sqrt("_n")).cast("long"))
    celled = df.join(sizes, match).withColumn("_cell", cell).drop("_n", *[f"_g{i}" for i in range(len(group))])
    within = Window.partitionBy(*group, "_cell").orderBy(F.xxhash64(F.lit(1), *order), *order)
    ranked = celled.withColumn("_rank", F.row_number().over(within) - 1)
    before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        celled.groupBy(*group, "_cell").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_shift", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(group)], F.col("_cell").alias("_c"), "_shift")
    )
    return (
        ranked.join(shifts, [*match, F.col("_cell") == F.col("_c")])
        .withColumn(name, F.col("_rank") + F.col("_shift"))
        .select(*df.columns, name)
    )
