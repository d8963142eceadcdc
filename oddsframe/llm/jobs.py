"""The corpus operators applied to the tables of a data folder.

Every job takes (spark, data_dir) and covers the whole of its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe.llm.decontamination import find_benchmark_items
from oddsframe.llm.exact_dedup import exact_groups
from oddsframe.llm.importance import resample_by_importance
from oddsframe.llm.main_text import extract_main_text
from oddsframe.llm.mixing import count_words, mix_sources, source_targets
from oddsframe.llm.periodic_runs import periodic_runs, strongest_run
from oddsframe.llm.quality import score_quality
from oddsframe.llm.secret_scan import scan_secrets
from oddsframe.llm.sharding import shard_manifest
from oddsframe.llm.simhash import near_duplicates
from oddsframe.llm.staging import Workspace
from oddsframe.llm.substring_dedup import duplicate_passages
from oddsframe.llm.toxicity import score_toxicity

SHINGLE, RADIUS = 3, 2
WEIGHTS, SHARE, MOST = [3, 1, 2], 1.5, 2
TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with a checksum of the spans of the plain kinds."""
    found = scan_secrets(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_confirmed")


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts; the latest document of each stays."""
    return exact_groups(_table(spark, data_dir, "documents"), keep="largest")


def near_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(_table(spark, data_dir, "documents"), shingle=SHINGLE, radius=RADIUS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document, of both views and combined."""
    return score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def substring_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that repeat a passage of an earlier document, counted, with a
    checksum of what is kept."""
    found = duplicate_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without a fixed quarter of the labels."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    scored = score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from each document so that sources meet their weights."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    docs = Workspace(spark, "mixing").save(docs, "sizes")
    targets = source_targets(docs, WEIGHTS, SHARE, MOST)
    mixed = mix_sources(docs, targets, ["doc_id"], MOST)
    goals = targets.withColumnRenamed("source", "_source")
    return mixed.join(goals, mixed["source"].eqNullSafe(goals["_source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that give away benchmark items."""
    return find_benchmark_items(_table(spark, data_dir, "documents"), benchmark_items(_table(spark, data_dir, "benchmark")))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items with a question and an answer: the whole text, and its second half."""
    words = F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")
    half = F.floor(F.size(words) / 2).cast("int")
    return benchmark.select("item_id", F.col("text").alias("question"), F.array_join(F.slice(words, half + 1, F.size(words)), " ").alias("answer"))


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document."""
    return shard_manifest(_table(spark, data_dir, "documents"))


def periodic_runs_report(docs: DataFrame) -> DataFrame:
    """The strongest periodic run of every document, with checksums of all its
    runs and of the text without the repetitions."""
    found = periodic_runs(docs)
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = strongest_run(F.col("runs"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))


def importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark's texts."""
    found = resample_by_importance(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=10, least_words=20, shortest=1, longest=1, seed=2024)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_main_text(_table(spark, data_dir, "pages"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))
