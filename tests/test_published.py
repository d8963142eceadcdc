"""Published tables: shared by reports, rebuilt when feeds change, joined in place."""

from __future__ import annotations

import os
import shutil

import pytest

from conftest import TABLES, data_root
from oddsframe.plans import published, report_jobs


@pytest.fixture
def feeds(tmp_path):
    for name in TABLES:
        shutil.copy(os.path.join(data_root(), "sf0.001", f"{name}.parquet"), tmp_path)
    return str(tmp_path)


def table_of(df) -> str:
    return df.inputFiles()[0].split("season=")[0]


def test_reports_share_tables_until_feeds_change(spark, feeds):
    first = table_of(published.ledger(spark, feeds))
    want = sorted(map(tuple, report_jobs.team_profit_job(spark, feeds).collect()))
    assert want and table_of(published.ledger(spark, feeds)) == first
    # Another session knows the folder, not the catalog entry.
    other = spark.newSession()
    for table in other.catalog.listTables():
        if table.name.startswith("bet_ledger_"):
            other.sql(f"DROP TABLE {table.name}")
    assert sorted(map(tuple, report_jobs.team_profit_job(spark, feeds).collect())) == want
    assert table_of(published.ledger(spark, feeds)) == first
    os.utime(os.path.join(feeds, "odds_lines.parquet"), (1, 1))
    assert table_of(published.ledger(spark, feeds)) != first


def test_bets_meet_their_games_without_a_shuffle(spark, feeds):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = published.ledger(spark, feeds, keep=report_jobs.SHARES)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == published.ledger(spark, feeds).count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_buckets_grow_with_the_rows_of_the_feed(spark, feeds, monkeypatch):
    """A feed that compresses well has as many rows to sort as any other."""
    monkeypatch.setattr(published, "BUCKET_ROWS", 3)
    lines = spark.read.parquet(os.path.join(feeds, "odds_lines.parquet")).count()
    files = published.ledger(spark, feeds, anew=True).inputFiles()
    buckets = {int(os.path.basename(f).split("_")[-1].split(".")[0]) for f in files}
    assert lines > 3 * published.LEAST_BUCKETS and max(buckets) >= published.LEAST_BUCKETS
