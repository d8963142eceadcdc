"""The games table and the bet ledger as catalog tables that reports share.

Both are partitioned by season and dealt into the same buckets by game, so joining
them moves no rows.  They are built once for each state of the feeds: a report
that finds them absent or older than the feeds publishes them anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe.operators.ledger import settle_bets
from oddsframe.plans import pipeline as p
from oddsframe.session import dataset_tag, job_dir
from oddsframe.sources.tables import read_note, replace_note, table_path

FEEDS = ["odds_lines", "box_scores", "team_aliases"]
# Rows of the odds feed for each bucket: a task sorts and joins the games of one.
LEAST_BUCKETS, BUCKET_ROWS = 8, 50_000
# Raised when the published columns or their meaning change.
TABLES_VERSION = 1


def feeds_state(spark: SparkSession, data_dir: str) -> str:
    """A checksum of the feeds' files, by place, size and time of change.  No file
    is opened."""
    paths = [table_path(data_dir, feed) for feed in FEEDS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return f"{TABLES_VERSION}:{files.agg(F.sum(mark)).first()[0]}"


def _publish(df: DataFrame, root: str, name: str, state: str, buckets: int) -> dict:
    """Write a table to a folder of its own and make it current."""
    version = uuid.uuid4().hex[:12]
    note = {"state": state, "table": f"{name}_{version}", "path": f"{root}/{version}", "buckets": buckets,
            "columns": ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)}
    # One task for each bucket, so a season has one file for each.
    writer = df.repartition(buckets, "game_id").write.partitionBy("season").bucketBy(buckets, "game_id").sortBy("game_id")
    writer.option("path", note["path"]).format("parquet").saveAsTable(note["table"])
    replace_note(df.sparkSession, f"{root}/current.json", note)
    return note


def _current(spark: SparkSession, data_dir: str, name: str, build, anew: bool) -> DataFrame:
    root = job_dir(spark, data_dir, "tables", name)
    state = feeds_state(spark, data_dir)
    note = None if anew else read_note(spark, f"{root}/current.json")
    if note is None or note["state"] != state:
        buckets = max(LEAST_BUCKETS, -(-spark.read.parquet(table_path(data_dir, "odds_lines")).count() // BUCKET_ROWS))
        note = _publish(build(buckets), root, f"{name}_{dataset_tag(data_dir)}", state, buckets)
    elif not spark.catalog.tableExists(note["table"]):  # published by another session
        spark.sql(f"CREATE TABLE IF NOT EXISTS {note['table']} ({note['columns']}) USING parquet PARTITIONED BY (season) "
                  f"CLUSTERED BY (game_id) SORTED BY (game_id) INTO {note['buckets']} BUCKETS LOCATION '{note['path']}'")
        spark.catalog.recoverPartitions(note["table"])
    return spark.table(note["table"])


def games(spark: SparkSession, data_dir: str, anew: bool = False) -> DataFrame:
    """Every game with codes, scores, labels and market margins."""
    return _current(spark, data_dir, "games", lambda tasks: p.labelled_games(spark, data_dir, tasks=tasks), anew)


def ledger(spark: SparkSession, data_dir: str, keep: list[str] | None = None, anew: bool = False) -> DataFrame:
    """Every settled bet, with the columns of its game to ``keep``."""
    bets = _current(spark, data_dir, "bet_ledger", lambda _: settle_bets(games(spark, data_dir, anew)), anew)
    return bets.join(games(spark, data_dir).select("game_id", *keep), "game_id") if keep else bets
