"""Importance resampling: documents that look like a target text are drawn more often.

Runs of words are hashed into buckets, and the buckets' frequencies in all
documents and in the target give each run a gain.  A document's weight is the
sum of its gains; with random noise added, the highest scores are a sample drawn
without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.llm.staging import Workspace
from oddsframe.llm.texts import portions

# ASCII characters other than letters and digits stand between words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hashed_runs(texts: pa.Array, shortest: int, longest: int, buckets: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words in each text, and for every length of run the texts and buckets of
    all runs, repeats included, in order.

    Words become indices into a dictionary.  Shifted against each other, the
    indices number the distinct runs, and only those are spelled out and hashed.
    """
    split = pc.split_pattern_regex(pc.fill_null(pc.ascii_lower(texts), ""), BETWEEN_WORDS)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    owner = owner.filter(filled).to_numpy()
    place = coded.indices.to_numpy()
    runs, names, found = place.astype(np.int64), coded.dictionary, []
    for length in range(1, longest + 1):
        if length > 1:
            pairs = runs[:-1] * len(coded.dictionary) + place[length - 1 :]
            distinct, runs = np.unique(pairs, return_inverse=True)
            first, last = np.divmod(distinct, max(1, len(coded.dictionary)))
            names = pc.binary_join_element_wise(names.take(pa.array(first)), coded.dictionary.take(pa.array(last)), " ")
        if length >= shortest:
            bucket = np.fromiter((zlib.crc32(name.as_buffer()) % buckets for name in names), np.int64, len(names))
            inside = owner[: len(runs)] == owner[length - 1 :]
            found.append((owner[: len(runs)][inside], bucket[runs][inside]))
        if len(runs) == 0:
            break
    return np.bincount(owner, minlength=len(texts)), found


def bucket_counts(texts: DataFrame, text: str, shortest: int, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words fall into each bucket, over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in portions(batches, 0):
            for _, found in hashed_runs(batch.column(0), shortest, longest, buckets)[1]:
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = texts.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # at most ``buckets`` rows
        out[bucket] = n
    return out


def bucket_gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed frequencies in the target and everywhere."""
    size = len(everywhere)
    all_runs, all_target = int(everywhere.sum()) + size, int(target.sum()) + size
    return np.array([math.floor(1000 * math.log((t + 1) * all_runs / ((s + 1) * all_target)))
                     for s, t in zip(everywhere.tolist(), target.tolist())], np.int64)


def sampling_noise(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, fixed by the key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample_by_importance(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 10,
                           least_words: int = 20, shortest: int = 1, longest: int = 2, buckets: int = 10_000,
                           seed: int = 0) -> DataFrame:
    """(key, n_words, n_features, weight, score, rank) of every document.

    Words are runs of ASCII letters, lower-cased, digits and all other than ASCII
    characters; features are all runs of ``shortest`` to ``longest`` words.
    ``percent`` of the documents of ``least_words`` or more are drawn, rounded
    down: the highest scores, equal ones by key.  ``rank`` counts them from 1 and
    is null for the others.  A null text has no words, weight 0 and is not drawn
    unless ``least_words`` is 0.  Null keys share their noise and come last among
    equals.  Repeated rows are each ranked.  An empty target counts every bucket as equally
    likely there.
    """
    work = Workspace(docs.sparkSession, "importance")
    gains = bucket_gains(bucket_counts(docs, text, shortest, longest, buckets), bucket_counts(target, text, shortest, longest, buckets))
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string"))
    schema = source.select("key").schema.add("n_words", "long").add("n_features", "long").add("weight", "long")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            words, found = hashed_runs(batch.column(1), shortest, longest, buckets)
            features, weight = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
            for owner, bucket in found:
                opens = np.searchsorted(owner, np.arange(len(words) + 1))
                features += np.diff(opens)
                weight += np.diff(np.r_[0, np.cumsum(gains[bucket])][opens])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words.astype(np.int64)), pa.array(features), pa.array(weight)], names=schema.names)

    scored = source.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + sampling_noise(F.col("key"), seed))
    scored = work.save(scored.withColumn("long_enough", F.col("n_words") >= least_words).withColumn("row", F.monotonically_increasing_id()), "scored")
    drawn = scored.filter("long_enough").count() * percent // 100
    # Each partition holds one stretch of the order, so a row's rank is its place there
    # plus the sizes of the partitions before it.
    order = [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("key"), F.asc("row")]
    placed = work.save(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "placed")
    part = F.shiftright("place", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())  # one row for each partition
    starts, before = [], 0
    for number, size in sizes:
        starts.append((number, before - (number << 33) + 1))
        before += size
    shifts = docs.sparkSession.createDataFrame(starts, "part long, shift long")
    rank = F.col("place") + F.col("shift")
    ranked = placed.withColumn("part", part).join(F.broadcast(shifts), "part")
    return ranked.select(F.col("key").alias(key), "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
