"""Quality classification by co-training of two views.

One classifier sees only the text's content, the other only metadata.  In each round either labels the documents it is sure of for the other
to learn from.  At the end both are calibrated on labels kept aside and
combined to score every document.
"""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from oddsframe.llm.logistic import fit_logistic, log_odds, probability
from oddsframe.llm.staging import Workspace
from oddsframe.llm.texts import slices

UPPER, DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
MARKS = "".join(set(string.punctuation) - set(".,'-")).encode()
SOURCE_SLOTS, LANGUAGE_SLOTS = 64, 8
# Weight of all pseudo-labels of a round beside that of all given labels.
PSEUDO_SHARE = 0.5


def content_view(text: str) -> list[float]:
    """Shares and lengths that describe the text itself, each of order 1."""
    body = text.encode("utf-8", "surrogatepass")
    words = body.split()
    size, count = max(1, len(body)), max(1, len(words))
    often = Counter(words)
    share = lambda marks: (len(body) - len(body.translate(None, marks))) / size
    lines = [line for line in body.split(b"\n") if line.strip()]
    return [
        len(often) / count, max(often.values(), default=0) / count, len(set(zip(words, words[1:]))) / count,
        share(UPPER), share(DIGITS), share(MARKS), share(b"|"), share(b".,"), len(body) / count / 10,
        math.log1p(len(words)) / 10, 1 - len(set(lines)) / max(1, len(lines)), float(not words),
    ]


def metadata_view(source: str | None, language: str | None, chars: int | None) -> list[float]:
    """Origin, language and stated length; nothing that is read from the text.
    Sources beyond SOURCE_SLOTS share slots by hash."""
    slots = [0.0] * (SOURCE_SLOTS + LANGUAGE_SLOTS)
    slots[zlib.crc32((source or "").encode()) % SOURCE_SLOTS] = 1.0
    slots[SOURCE_SLOTS + zlib.crc32((language or "").encode()) % LANGUAGE_SLOTS] = 1.0
    size = math.log1p(max(0, chars or 0))
    return [*slots, size / 10, size**2 / 100]


def describe(docs: DataFrame, whole: bool = False) -> DataFrame:
    """(carried, content, metadata): both views of every document, and its id or,
    with ``whole``, its row."""
    source = docs.select(
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), *[F.struct("*").alias("document")] * whole).alias("carried"),
        "text", F.col("source").cast("string"), F.col("lang").cast("string"), F.col("n_chars").cast("long"))
    kind = pa.list_(pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, sources, languages, chars = (c.to_pylist() for c in batch.columns[1:])
            texts = [t or "" for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([content_view(t) for t in texts], kind),
                 pa.array([metadata_view(*row) for row in zip(sources, languages, chars)], kind)],
                names=["carried", "content", "metadata"])

    schema = source.select("carried").schema.add("content", ArrayType(DoubleType())).add("metadata", ArrayType(DoubleType()))
    return source.mapInArrow(run, schema).select("carried.*", "content", "metadata")


def score_quality(docs: DataFrame, labels: DataFrame, rounds: int = 2, sure: float = 0.95, whole: bool = False) -> DataFrame:
    """(doc_id, content_score, metadata_score, score) of every document, with
    ``whole`` also its row as a struct ``document``.  The scores are
    probabilities of label 1; ``score`` combines both views.

    ``labels`` has doc_id and quality (0, 1 or null).  The classifiers learn from
    all labelled documents and from every other that one of them is sure of.  All
    those others weigh half as much as all given labels together, at most half as
    much each, so given labels do not fade as the corpus grows.  All documents
    are scored.  Null and empty texts are described as such and scored too.
    Without labels of both kinds every score is 0.5.  Repeated documents are
    each scored, repeated labels count as one if they agree and are dropped if
    they do not.
    """
    work = Workspace(docs.sparkSession, "quality")
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("_high")).filter("label = _high").drop("_high")
    views = work.save(describe(docs).join(known, "doc_id", "left"), "views")
    marked = views.filter("label is not null").withColumn("weight", F.lit(1.0))
    pool = views.filter("label is null")
    aside = F.pmod(F.xxhash64(F.lit("aside"), "doc_id"), F.lit(4)) == 0
    train, held = marked.filter(~aside), marked.filter(aside)

    def calibrated(view: str, extra: DataFrame | None) -> Column:
        """The log-odds of one view, corrected on the labels kept aside."""
        rows = train.select(view, "label", "weight")
        odds = log_odds(fit_logistic(rows if extra is None else rows.union(extra), view), F.col(view))
        scale = fit_logistic(held.select(F.array(odds).alias("odds"), "label", "weight"), "odds")
        return log_odds(scale, F.array(odds))

    given = train.count()
    teacher = {"content": "metadata", "metadata": "content"}
    odds = {view: calibrated(view, None) for view in teacher}
    for _ in range(rounds):
        lessons = {}
        for view, other in teacher.items():
            p = probability(odds[other])
            confident = pool.withColumn("_p", p).filter((F.col("_p") >= sure) | (F.col("_p") <= 1 - sure))
            weight = PSEUDO_SHARE * min(1.0, given / max(1, confident.count()))
            lessons[view] = confident.select(view, (F.col("_p") > 0.5).cast("int").alias("label"), F.lit(weight).alias("weight"))
        odds = {view: calibrated(view, lessons[view]) for view in teacher}
    both = F.array(odds["content"], odds["metadata"])
    joint = fit_logistic(held.select(both.alias("odds"), "label", "weight"), "odds")
    return (describe(docs, whole) if whole else views).select(
        "doc_id", probability(odds["content"]).alias("content_score"), probability(odds["metadata"]).alias("metadata_score"),
        probability(log_odds(joint, both)).alias("score"), *["document"] * whole)
