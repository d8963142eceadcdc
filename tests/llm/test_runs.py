"""Periodic runs against a search that tries every period at every word."""

import random

import numpy as np
from pyspark.sql import functions as F

from oddsframe.llm.periodic_runs import find_runs, periodic_runs, strongest_run
from oddsframe.llm.suffixes import SuffixArray, nearest_smaller


def runs_by_trial(words, least, times):
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, times * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


def looping_words(rng):
    """Made-up sequences over few words, with stretches that repeat."""
    words = []
    while len(words) < rng.randint(0, 70):
        words += [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 9))] * rng.choice([1, 1, 3, 5])
    return words


def test_suffixes_come_in_order():
    rng = random.Random(5)
    for _ in range(50):
        values = looping_words(rng) + [9]
        suffixes = SuffixArray(np.array(values))
        in_order = sorted(range(len(values)), key=lambda i: values[i:])
        assert suffixes.order.tolist() == in_order
        assert suffixes.order[suffixes.place].tolist() == list(range(len(values)))
        for k in range(1, len(values)):
            a, b = values[in_order[k - 1] :], values[in_order[k] :]
            assert suffixes.common[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_nearest_smaller():
    rng = random.Random(6)
    for _ in range(100):
        values = np.array([rng.randrange(5) for _ in range(rng.randint(1, 30))])
        for or_equal in (False, True):
            want = [max((j for j in range(i) if values[j] < values[i] + or_equal), default=-1) for i in range(len(values))]
            assert nearest_smaller(values, or_equal).tolist() == want


def test_runs_equal_those_found_by_trial():
    rng = random.Random(7)
    for least, times in [(6, 3), (4, 2), (24, 3), (3, 3)] * 100:
        texts = [looping_words(rng) for _ in range(rng.randint(1, 4))]
        assert find_runs([np.array(t, np.int64) for t in texts], least, times) == [runs_by_trial(t, least, times) for t in texts]


def test_documents(spark):
    long_loop = " ".join(["x", *[f"w{i % 1000}" for i in range(60_000)], "y"])
    rows = [(1, "a b c " * 8 + "d"), (2, None), (3, " \n\t"), (4, "a " * 23), (5, "a b\n" * 24), (6, long_loop), (1, "a b c " * 8 + "d"), (None, "b " * 24)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("runs", F.lit("other")).withColumn("n_words", F.lit(0))
    found = periodic_runs(docs).withColumn("best", strongest_run(F.col("runs"))).collect()
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed_text) for r in found))
    assert [g[:3] for g in got] == [
        (0, 24, [(0, 24, 1)]), (1, 25, [(0, 24, 3)]), (1, 25, [(0, 24, 3)]), (2, 0, []), (3, 0, []), (4, 23, []),
        (5, 24, [(0, 24, 1)]), (6, 60_002, [(1, 60_000, 1000)])]
    texts = [g[3] for g in got]
    assert texts[:7] == ["b", "a b c d", "a b c d", "", "", " ".join("a" * 23), "a b"]
    assert texts[7].split() == ["x", *[f"w{i}" for i in range(1000)], "y"]
    assert all((r.best is None) == (not r.runs) for r in found)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_the_strongest_run_has_most_periods(spark):
    text = " ".join(["a b c"] * 10 + ["|"] + ["d"] * 30 + ["|"] + ["e"] * 30)
    found = periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert tuple(found.select(strongest_run(F.col("runs")).alias("best")).first().best) == (31, 30, 1)
