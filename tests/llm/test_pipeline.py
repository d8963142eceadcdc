"""The whole corpus pipeline over tables made up here, odd rows included."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices(["ta", "ne", "ri", "so", "mu", "ka"], k=rng.randint(2, 4)))
    docs, good = [], {}
    for i in range(600):
        good[i] = i % 4 != 0
        words = [word() for _ in range(60)]
        text = " ".join(words) if good[i] else " ".join([words[0].upper() + "!!!"] * 60)
        docs.append((i, text, "en", f"s{i % 3}", len(text)))
    copied, leaked = docs[1][1], " ".join(word() for _ in range(30))
    docs += [(700 + i, copied, "en", "s1", len(copied)) for i in range(20)]
    docs.append((800, f"{docs[2][1]} {leaked} {docs[3][1]}", "en", "s2", 900))
    odd = [(900, None, None, None, None), (901, "", "en", "s0", 0), (902, docs[5][1], None, None, None), (902, docs[5][1], None, None, None)]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(g), 0) for i, g in good.items() if i % 2 or i % 8 == 0], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*table.columns, "shard"]
    rows = out.collect()
    copies, texts = Counter(r["doc_id"] for r in rows), dict((d[0], d[1]) for d in docs)
    assert 800 not in copies and max(copies.values()) <= 2
    assert len({i for i in copies if texts.get(i) == copied}) <= 1
    assert sum(good.get(i, True) for i in copies) > 0.9 * len(copies) > 100
    assert len({(r["doc_id"], r["shard"]) for r in rows}) == len(copies) and all(0 <= r["shard"] < 24 for r in rows)


def test_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
