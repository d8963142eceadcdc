"""Duplicate detection against brute-force versions over small corpora made up here."""

from __future__ import annotations

import hashlib
import random
import string

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from oddsframe.llm.exact_dedup import exact_groups
from oddsframe.llm.simhash import covering_masks, fingerprint, near_duplicates
from oddsframe.llm.substring_dedup import duplicate_passages, pack_bits, unpack_bits

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text: str | None) -> list[str]:
    return [w for w in "".join(" " if c in BLANKS else c for c in text or "").split(" ") if w]


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(400)]
    passages = [" ".join(rng.choices(words, k=n)) for n in (12, 13, 14, 30, 60)]
    texts: list[str | None] = [None, "", "  \n", "one", "ONE", "two words", "É É É", "é é é", "a b \x1f c"]
    for _ in range(60):
        parts = rng.choices(words, k=rng.randint(5, 60))
        for passage in rng.sample(passages, rng.randint(0, 2)):
            parts.insert(rng.randrange(len(parts)), passage)
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    for text in rng.sample([t for t in texts if t], 15):
        texts += [text, text.upper(), text + " tail", text.replace(" ", "  ")]
    texts += ["same " * 3000, "same " * 3000, " ".join(rng.choices(words, k=20_000))]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, "doc_id long, text string").repartition(5)


@pytest.mark.parametrize("digest", [F.md5, lambda t: F.length(t) % 3])
def test_exact_groups_compare_bytes_within_a_digest(docs, corpus, digest):
    groups: dict[str, list[int]] = {}
    for doc, text in corpus:
        groups.setdefault((text or "").translate(LOWER), []).append(doc)
    want = {
        (doc, max(ids), len(ids), doc == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for doc in ids}
    assert {tuple(r) for r in exact_groups(docs, digest=digest, keep="largest").collect()} == want


def test_exact_groups_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a"), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, exact_groups(rows).select("doc_id", "keep_id", "group_size", "kept").collect()), key=repr)
    assert got == [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)]
    assert exact_groups(rows.limit(0)).count() == 0


def plain_fingerprint(text: str | None, shingle: int) -> int:
    words = split((text or "").translate(LOWER))
    runs = [words[i : i + shingle] for i in range(len(words) - shingle + 1)] or [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], radius: int) -> dict[int, int]:
    label = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints(corpus):
    for _, text in corpus:
        assert fingerprint(text or "", 3) == plain_fingerprint(text, 3)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_a_mask_avoids_any_few_bits(radius):
    rng = random.Random(radius)
    masks = covering_masks(radius)
    for _ in range(3000):
        changed = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(not mask & changed for mask in masks)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_components_of_all_near_fingerprints(spark, monkeypatch, radius):
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(12)]
    for _ in range(150):
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    docs = spark.createDataFrame([(i, str(v - (v >> 63 << 64))) for i, v in enumerate(values)], "doc_id long, text string")
    from oddsframe.llm import simhash

    def given(docs, text, shingle, carried):
        return docs.select(carried.alias("carried"), F.col(text).cast("long").alias("fingerprint"))

    monkeypatch.setattr(simhash, "fingerprints", given)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, radius=radius).collect()}
    assert got == components(dict(enumerate(values)), radius)


def test_near_duplicates_of_whole_rows(docs, corpus):
    want = components({doc: plain_fingerprint(text, 3) for doc, text in corpus}, 2)
    rows = near_duplicates(docs.withColumn("fingerprint", F.lit("own")), shingle=3, radius=2, whole=True).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    assert {r["doc_id"] for r in rows if r["kept"]} == set(want.values())
    assert {r["document"]["fingerprint"] for r in rows} == {"own"}


def test_near_duplicates_of_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (None, None)], "doc_id long, text string")
    got = near_duplicates(rows).collect()
    assert sorted((r["component_id"] for r in got), key=repr) == [7, 7, 7, None]
    assert sum(r["kept"] for r in got) == 2
    assert near_duplicates(rows.limit(0)).count() == 0


def test_passages_of_earlier_documents(docs, corpus):
    size, first = 13, {}
    for doc, text in corpus:
        words = split(text)
        for i in range(len(words) - size + 1):
            first.setdefault(tuple(words[i : i + size]), doc)
    got = {r["doc_id"]: r for r in duplicate_passages(docs).collect()}
    assert len(got) == len(corpus)
    for doc, text in corpus:
        words = split(text)
        gone = {i + k for i in range(len(words) - size + 1) if first[tuple(words[i : i + size])] < doc for k in range(size)}
        assert got[doc]["n_words"] == len(words)
        assert got[doc]["n_removed"] == len(gone)
        assert got[doc]["kept_text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        for start, end, origin in got[doc]["spans"]:
            held = " ".join(split(corpus[origin - corpus[0][0]][1]))
            assert origin < doc and " ".join(words[start : start + size]) in held and set(range(start, end)) <= gone


def test_passages_of_odd_rows(spark):
    long = " ".join(map(str, range(20)))
    rows = spark.createDataFrame([(None, long), (3, long), (3, long), (4, long), (-9, None)], "doc_id long, text string")
    got = sorted(((r["doc_id"], r["n_removed"]) for r in duplicate_passages(rows).collect()), key=repr)
    assert got == [(-9, 0), (3, 0), (3, 0), (4, 20), (None, 0)]
    assert duplicate_passages(rows.limit(0)).count() == 0


@pytest.mark.parametrize("width", [8, 41, 60, 64])
def test_packed_bits_come_back(width):
    rng = random.Random(width)
    values = np.array([0, 2**width - 1, *(rng.getrandbits(width) for _ in range(99))], np.uint64)
    parts = [pack_bits(values[:5], width), pack_bits(values[5:], width)]
    assert unpack_bits(parts, width).tolist() == values.tolist()
    assert unpack_bits([], width).tolist() == []
