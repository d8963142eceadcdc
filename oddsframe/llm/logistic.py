"""Small helpers around Spark's logistic regression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that one task of a fit holds in memory.
TASK_ROWS = 50_000


def bounded(df: DataFrame, rows: int, key: str) -> DataFrame:
    """All of ``df`` or, if it is longer, a sample of about ``rows`` rows by hash of the key."""
    count = df.count()
    if count <= rows:
        return df
    return df.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(1_000_000 * rows / count))


def fit_logistic(df: DataFrame, features: str, strength: float = 1e-3) -> LogisticRegressionModel | None:
    """Fit on an array column, a 0/1 ``label`` and a ``weight``; None without both labels."""
    counts = [n for _, n in df.groupBy("label").count().collect()]
    if len(counts) < 2:
        return None
    rows = df.select(array_to_vector(F.col(features)).alias("features"), F.col("label").cast("double"), F.col("weight").cast("double"))
    return LogisticRegression(weightCol="weight", regParam=strength, maxIter=40).fit(rows.coalesce(max(4, sum(counts) // TASK_ROWS)))


def log_odds(model: LogisticRegressionModel | None, features: Column) -> Column:
    """The model's score of an array column before the logistic function; 0 without a model."""
    if model is None:
        return F.lit(0.0)
    terms = [F.element_at(features, i + 1) * F.lit(float(c)) for i, c in enumerate(model.coefficients.toArray()) if c]
    return sum(terms, F.lit(float(model.intercept)))


def probability(odds: Column) -> Column:
    return 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), odds))))
