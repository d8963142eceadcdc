"""Toxicity scores from weak supervision.

Many voters look for words and word beginnings: a fixed lexicon and patterns
mined from labelled documents.  A generative model of their votes estimates how
reliable and how redundant each is.  A linear classifier learns from the
model's posterior labels and scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.llm.logistic import bounded, fit_logistic
from oddsframe.llm.staging import Workspace
from oddsframe.llm.texts import slices

# Common English insults.
LEXICON = [
    "clown", "disgusting", "dumb", "fool", "garbage", "hate", "idiot", "loser", "moron", "pathetic", "pig", "scum",
    "shut", "sick", "stupid", "trash", "ugly", "vermin", "worthless",
]
PREFIXES = range(3, 8)
LETTERS = re.compile(r"[^\W\d_]+")
EVIDENCE = 12.0
# How far given labels and, without any, the lexicon are believed; share of toxic texts to start from.
TRUST, RARE = 0.9, 0.05


def signs(text: str) -> set[str]:
    """Lower-case words of a text and, marked with ``*``, their beginnings."""
    words = set(LETTERS.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in PREFIXES if len(w) > n}


def _count_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2048):
        seen = {0: Counter(), 1: Counter()}
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen[label].update(signs(text or ""))
        found = list(seen[1])  # a sign that no toxic text here has cannot be told yet, so all are sent
        found += [s for s in seen[0] if s not in seen[1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.string()), pa.array([seen[1][s] for s in found], pa.int64()), pa.array([seen[0][s] for s in found], pa.int64())],
            names=["sign", "toxic", "clean"])


def mine_signs(labelled: DataFrame, most: int) -> list[str]:
    """Up to ``most`` signs that set toxic texts apart, from (text, label) rows.

    A sign counts if toxic texts are at least three times as common among those
    that have it as among all, with evidence (a log-likelihood ratio) too strong
    for chance among so many signs.  Of beginnings that mark as many texts only
    the first stays.
    """
    totals = labelled.agg(F.sum("label"), F.count(F.lit(1))).first()
    toxic, texts = totals[0] or 0, totals[1] or 0
    if not toxic or toxic == texts:
        return []
    base = toxic / texts
    counts = labelled.select("text", "label").mapInArrow(_count_signs, "sign string, toxic long, clean long")
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = F.col("toxic") * F.log(share / base) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0)
    best = (
        counts.groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic > 1").filter(share >= min(3 * base, (1 + base) / 2)).withColumn("evidence", evidence)
        .filter(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), F.length("sign"), "sign").limit(8 * most).collect()
    )
    kept: dict[tuple, str] = {}
    for row in best:
        kept.setdefault((row["toxic"], row["clean"], row["sign"][:3]), row["sign"])
    return list(kept.values())[:most]


def _present(text: str, places: dict[str, int]) -> list[int]:
    """Places of the listed signs in a text."""
    found = set()
    for word in set(LETTERS.findall(text.lower())):
        if (at := places.get(word)) is not None:
            found.add(at)
        for n in PREFIXES:
            if len(word) > n and (at := places.get(word[:n] + "*")) is not None:
                found.add(at)
    return sorted(found)


def _logit(p: np.ndarray | float) -> np.ndarray | float:
    return np.log(p / (1 - p))


def fit_label_model(votes: np.ndarray, given: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior of the toxic class for each row of 0/1 votes, seen ``counts`` times.

    A voter that does not fire abstains.  The ``given`` labels are one more
    voter, trusted but not blindly.  Expectation-maximisation alternates between
    posteriors and the accuracy of each voter.  Voters that fire together within
    a class more than chance has it say the same thing several times; their
    evidence is divided by the size of that agreement.
    """
    fires = votes.astype(float)
    silent = ~fires.any(axis=1)
    posterior = np.where(given == 1, TRUST, 1 - TRUST)
    for _ in range(rounds):
        weight = counts * posterior
        accuracy = (weight @ fires + 1) / (counts @ fires + 2)
        base = _logit((weight[silent].sum() + 0.5) / (counts[silent].sum() + 10))
        agreement = np.zeros((fires.shape[1],) * 2)
        for w in (weight, counts - weight):
            rate = w @ fires / max(w.sum(), 1e-9)
            spread = np.sqrt(np.clip(rate * (1 - rate), 1e-9, None))
            joint = (fires * w[:, None]).T @ fires / max(w.sum(), 1e-9) - np.outer(rate, rate)
            agreement += w.sum() / counts.sum() * np.clip(joint / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(agreement, 1)
        odds = base + fires @ ((_logit(accuracy) - base) / agreement.sum(axis=0)) + np.where(given == 1, 1, -1) * _logit(TRUST)
        new = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
    return posterior


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, fit_rows: int = 20_000,
                   most_signs: int = 200) -> DataFrame:
    """(doc_id, score) of every document: the probability that it is toxic.

    ``labels`` has doc_id and toxic (0, 1 or null); ``usable`` is a condition on
    doc_id for those that may be learned from.  Signs and classifier are fitted
    on at most about ``fit_rows`` labelled documents, every whole text is scored.
    The ``most_signs`` signs with the strongest evidence and the fixed lexicon
    all vote.  A null or empty text has no signs and gets the score of such texts.
    Without labels the lexicon alone votes, and each of its words is believed alike.  Repeated documents are each scored;
    a document with labels that disagree is not learned from.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "toxicity")
    known = labels.filter(usable) if usable is not None else labels
    known = known.groupBy("doc_id").agg(F.min("toxic").alias("label"), F.max("toxic").alias("_high")).filter("label = _high").drop("_high")
    known = bounded(known, fit_rows, "doc_id")
    labelled = work.save(docs.select("doc_id", "text").join(known, "doc_id").select("text", F.col("label").cast("int")), "labelled")
    listed = [*dict.fromkeys([*mine_signs(labelled, most_signs), *LEXICON])]
    places = {sign: i for i, sign in enumerate(listed)}
    width = len(listed)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [_present(t or "", places) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], names=["found", "label"])

    # Of every labelled text only its signs are left; equal ones are counted.
    rows = labelled.mapInArrow(mark, "found array<int>, label int").groupBy("found", "label").agg(
        F.count(F.lit(1)).alias("n")).orderBy("found", "label").collect()
    scale, start = 1.0, float(_logit(RARE))
    weights = np.array([_logit(TRUST) - start if sign in LEXICON else 0.0 for sign in listed])
    if rows:
        matrix = np.zeros((len(rows), width))
        for i, row in enumerate(rows):
            matrix[i, row["found"]] = 1
        given, counts = np.array([r["label"] for r in rows]), np.array([r["n"] for r in rows], float)
        posterior = fit_label_model(matrix, given, counts)
        soft = [(r.tolist(), label, float(n * p)) for r, n, q in zip(matrix, counts, posterior) for label, p in ((1, q), (0, 1 - q))]
        model = fit_logistic(spark.createDataFrame(soft, "features array<double>, label int, weight double"), "features", 1e-4)
        if model is not None:
            weights, start = model.coefficients.toArray(), model.intercept
            odds = matrix @ weights + start
            known = [([float(o)], int(label), float(n)) for o, label, n in zip(odds, given, counts)]
            fit = fit_logistic(spark.createDataFrame(known, "features array<double>, label int, weight double"), "features", 1e-4)
            if fit is not None and fit.coefficients[0] > 0:
                scale, start = float(fit.coefficients[0]), float(fit.intercept) + float(fit.coefficients[0]) * start
    schema = docs.select("doc_id").schema.add("score", "double")
    weights = (weights * scale).tolist()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            odds = np.array([start + sum(weights[i] for i in _present(t or "", places)) for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, schema)
