"""From raw documents to a training mix, stage by stage.

Low-quality documents go, one of each group of near-duplicates stays, documents
that give away benchmark items go, sources are mixed to target weights, and what
is left is dealt to shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe.llm.decontamination import drop_benchmark_items
from oddsframe.llm.jobs import MOST, RADIUS, SHARE, SHINGLE, WEIGHTS, benchmark_items
from oddsframe.llm.mixing import count_words, mix_sources, source_targets
from oddsframe.llm.quality import score_quality
from oddsframe.llm.sharding import assign_shards
from oddsframe.llm.simhash import near_duplicates
from oddsframe.llm.staging import Workspace

GOOD_FROM = 0.5
SHARDS = 24


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely of low than of high quality."""
    scored = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), whole=True)
    return scored.filter(F.col("score") >= GOOD_FROM).select("document.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates(docs, shingle=SHINGLE, radius=RADIUS, whole=True).filter("kept").select("document.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that give away benchmark items."""
    return drop_benchmark_items(docs, benchmark_items(spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    work = Workspace(spark, "mix")
    rows = work.save(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "rows")
    sizes = work.save(rows.select(
        "row", "document.doc_id", "document.source", F.md5(F.coalesce("document.text", F.lit(""))).alias("body"),
        count_words(F.col("document.text")).alias("size")), "sizes")
    mixed = mix_sources(sizes, source_targets(sizes, WEIGHTS, SHARE, MOST), ["doc_id", "body"], MOST)
    taken = mixed.filter("copies > 0").select("row", "copies")
    repeated = rows.join(taken, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each document belongs to; its copies share one."""
    return assign_shards(docs, "doc_id", SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each is written to the
    shared folder, read back by the next and deleted once that is written."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, sf_dir), f"stage-{place}")
        if place:
            work.drop(f"stage-{place - 1}")
    return docs
