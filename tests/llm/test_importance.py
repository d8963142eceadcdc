"""Importance resampling against a plain computation over small texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from oddsframe.llm.importance import resample_by_importance


def features(text, shortest, longest, buckets):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def plain_resample(docs, target, percent, least_words, shortest, longest, buckets, seed):
    found = [(key, *features(text, shortest, longest, buckets)) for key, text in docs]
    everywhere = Counter(b for _, _, runs in found for b in runs)
    wanted = Counter(b for text in target for b in features(text, shortest, longest, buckets)[1])
    all_runs, all_wanted = sum(everywhere.values()) + buckets, sum(wanted.values()) + buckets
    rows = []
    for key, words, runs in found:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_runs / ((everywhere[b] + 1) * all_wanted))) for b in runs)
        share = (int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((key, words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(share)))))
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[: len(able) * percent // 100])}
    return [(*r, ranks.get(r[0])) for r in rows]


def test_resampling_equals_a_plain_computation(spark):
    rng = random.Random(8)
    vocabulary = ["Odds", "line", "über", "MÜLL", "x1", "the", "a", "b", "日本", "game"]
    docs = [(i, " -\n,".join(rng.choices(vocabulary, k=rng.randint(0, 40)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "."), (1003, "the line " * 50_000), (None, "game odds")]
    target = ["the odds line", None, "Odds\x00odds"]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    for name in ("rank", "key", "row", "place", "part"):
        table = table.withColumn(name, F.lit("other"))
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for shortest, longest, least in [(1, 1, 20), (1, 2, 3), (2, 3, 0)]:
        got = resample_by_importance(table, goal, percent=30, least_words=least, shortest=shortest, longest=longest, buckets=97, seed=4)
        want = plain_resample(docs, target, 30, least, shortest, longest, 97, 4)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(7, "a b c")] * 40, "doc_id long, text string")
    none = table.limit(0)
    ranks = [r["rank"] for r in resample_by_importance(table, none, percent=50, least_words=1).collect()]
    assert sorted(ranks, key=lambda r: r or 99) == [*range(1, 21), *[None] * 20]
    assert resample_by_importance(none, table).count() == 0
