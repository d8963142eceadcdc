"""Sharding, mixing, quality and toxicity over small inputs made up here."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from oddsframe.llm import quality
from oddsframe.llm.logistic import fit_logistic
from oddsframe.llm.mixing import count_words, mix_sources, source_targets
from oddsframe.llm.quality import score_quality
from oddsframe.llm.ranking import number_rows
from oddsframe.llm.sharding import jump_hash, shard_manifest
from oddsframe.llm.toxicity import score_toxicity


def plain_jump(key: int, shards: int) -> int:
    key, shard, after = key % (1 << 64), -1, 0
    while after < shards:
        shard = after
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        after = int((shard + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return shard


def test_jump_hash_follows_the_published_steps(spark):
    rng = random.Random(1)
    keys = [0, 1, -1, (1 << 63) - 1, -(1 << 63), *(rng.getrandbits(64) - (1 << 63) for _ in range(500))]
    rows = spark.createDataFrame([(k,) for k in keys], "key long")
    for shards in (1, 2, 24, 25, 100):
        got = {r[0]: r[1] for r in rows.select("key", jump_hash(F.col("key"), shards)).collect()}
        assert got == {k: plain_jump(k, shards) for k in keys}
    with pytest.raises(ValueError):
        jump_hash(F.col("key"), 0)


def test_shard_manifest(spark):
    rows = [(i, "é" * (i % 7)) for i in range(3000)] + [(5, "x")] * 400 + [(None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("own"))
    got = shard_manifest(docs.repartition(7)).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    places = defaultdict(list)
    for r in got:
        places[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 24)
    assert len({(r["doc_id"], r["shard"]) for r in got}) == 3001
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values()) and set(places) == set(range(24))
    assert shard_manifest(docs.limit(0)).count() == 0


def test_numbers_do_not_depend_on_partitions(spark):
    rows = spark.createDataFrame([(i % 3 if i % 5 else None, i) for i in range(2000)], "g long, v long")
    numbered = [sorted(map(tuple, number_rows(rows.repartition(n), ["g"], ["v"], "n").collect()), key=repr) for n in (1, 9)]
    assert numbered[0] == numbered[1]


def plain_targets(sizes: dict, weights: list, share: float, most: float) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, fixed, left = {}, set(), share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        target.update({s: left * weight[s] / sum(weight[x] for x in free) for s in free})
        over = [s for s in free if target[s] > most * sizes[s]]
        if not over:
            return target
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
            fixed.add(s)


@pytest.mark.parametrize("seed", range(4))
def test_targets_and_mix(spark, seed):
    rng = random.Random(seed)
    sources = [None, "a", "B", "é", "", "z"][: rng.randint(1, 6)]
    rows = [(i, rng.choice(sources), rng.choice([0, 1, 3, 20, 20, 400])) for i in range(800)]
    rows += [(1000 + i, sources[0], 20) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    targets = source_targets(docs, [3, 1, 2], 1.5, 2)
    want = plain_targets(sizes, [3, 1, 2], 1.5, 2)
    assert {r["source"]: r["target"] for r in targets.collect()} == pytest.approx(want)
    mixed = [mix_sources(docs.repartition(n), targets, ["doc_id"]).collect() for n in (2, 5)]
    assert sorted(map(tuple, mixed[0]), key=repr) == sorted(map(tuple, mixed[1]), key=repr)
    taken = Counter()
    for r in mixed[0]:
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
    assert len(mixed[0]) == len(rows)
    assert all(abs(taken[s] - want[s]) <= 2 for s in sizes)


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (2, "s", " a\tb c ")], "doc_id long, source string, text string")
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    assert sorted(r["size"] for r in sized.collect()) == [0, 0, 2]
    assert mix_sources(sized, source_targets(sized, [1], 1.5, 2), ["doc_id"]).count() == 3
    none = sized.limit(0)
    assert mix_sources(none, source_targets(none, [1], 1.5, 2), ["doc_id"]).count() == 0


def area(scored: list[tuple[float, int]]) -> float:
    """Share of (bad, good) pairs in the right order."""
    good, bad = [s for s, y in scored if y], [s for s, y in scored if not y]
    return sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))


def prose(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(["ta", "ne", "ri", "so", "mu", "ka"], k=rng.randint(1, 4))) for _ in range(count)]


def test_quality_on_documents_kept_aside(spark):
    rng = random.Random(2)
    docs, truth = [(9000, None, None, None, None), (9001, "", "s", "en", 0), (9001, "", "s", "en", 0)], {}
    for i in range(900):
        good = rng.random() < 0.7
        words = prose(rng, 80)
        text = " ".join(words) if good else " ".join(w.upper() + "!!" for w in words[:8] * 10)
        source = f"s{rng.randint(0, 3) + (0 if good == (rng.random() < 0.8) else 3)}"
        docs.append((i, text, source, "en", len(text)))
        truth[i] = int(good)
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, n_chars long").withColumn("score", F.lit("own"))
    labels = spark.createDataFrame([(i, y, 0) for i, y in truth.items() if i % 2] + [(1, 0, 0), (1, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    got = score_quality(table, labels).collect()
    assert len(got) == len(docs) and all(0 <= r["score"] <= 1 for r in got)
    assert area([(r["score"], truth[r["doc_id"]]) for r in got if r["doc_id"] < 900 and r["doc_id"] % 2 == 0]) > 0.95
    assert {r["score"] for r in score_quality(table, labels.limit(0)).collect()} == {0.5}
    assert score_quality(table.limit(0), labels).count() == 0


def test_every_unlabelled_document_can_teach_quality(spark, monkeypatch):
    # Made-up texts of two kinds that either view tells apart.
    good = F.col("id") % 2 == 0
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.when(good, F.concat(F.lit("a plain line about "), "id")).otherwise(F.lit("BUY! BUY! BUY! BUY!")).alias("text"),
        F.when(good, "s").otherwise("t").alias("source"), F.lit("en").alias("lang"), F.lit(20).alias("n_chars"))
    labels = spark.range(400).select(F.col("id").alias("doc_id"), good.cast("int").alias("quality"))
    fitted = []

    def counted(rows, *options):
        weight = {r["given"]: (r["n"], r["total"]) for r in rows.groupBy((F.col("weight") == 1).alias("given")).agg(
            F.count("*").alias("n"), F.sum("weight").alias("total")).collect()}
        fitted.append(weight)
        return fit_logistic(rows, *options)

    monkeypatch.setattr(quality, "fit_logistic", counted)
    score_quality(docs, labels)
    taught = [w for w in fitted if False in w]
    assert max(w[False][0] for w in taught) == 39_600
    assert all(w[False][1] <= 0.5001 * w[True][1] for w in taught)


def test_toxicity_on_documents_kept_aside(spark):
    rng = random.Random(4)
    docs, truth = [(9000, None), (9001, ""), (9001, "")], {}
    for i in range(1200):
        toxic, words = rng.random() < 0.2, prose(rng, 60)
        if toxic:  # half use common insults, half words that start alike
            words[::20] = rng.choices(["idiot", "Scum", "moron,"], k=3) if i % 2 else ["zur" + w for w in words[:3]]
        docs.append((i, " ".join(words)))
        truth[i] = int(toxic)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("own"))
    labels = spark.createDataFrame([(i, 1, y) for i, y in truth.items()] + [(1, 1, 0), (1, 1, 1), (3, 1, None)], "doc_id long, quality int, toxic int")
    got = score_toxicity(table, labels, F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(docs) and all(0 <= r["score"] <= 1 for r in got)
    held = [(r["score"], truth[r["doc_id"]]) for r in got if r["doc_id"] < 1200 and r["doc_id"] % 3 == 0]
    assert area(held) > 0.98
    assert sum((s >= 0.3) != y for s, y in held) < 0.03 * len(held)
    alone = {r["doc_id"]: r["score"] for r in score_toxicity(table, labels.limit(0)).collect()}
    insulted = {i for i, text in docs if set((text or "").lower().replace(",", "").split()) & {"idiot", "scum", "moron"}}
    assert len(alone) == 1202 and all((score >= 0.85) == (i in insulted) and (score <= 0.1) == (i not in insulted) for i, score in alone.items())
    assert score_toxicity(table.limit(0), labels).count() == 0
