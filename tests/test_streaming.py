"""Streams: restartable, batch-independent results."""

from __future__ import annotations

import os
import tempfile


from conftest import data_root
from oddsframe.sources.odds import clean_odds, current_odds
from oddsframe.sources.schemas import ODDS_LINES
from oddsframe.streaming.ev_requests import run_ev_pricing
from oddsframe.streaming.odds_upsert import run_odds_upsert


def test_upsert_restart_equals_batch_rule(spark):
    src = os.path.join(data_root(), "sf0.01", "odds_lines.parquet")
    feed = spark.read.schema(ODDS_LINES).parquet(src)
    work = tempfile.mkdtemp(prefix="upsert-")
    folder = os.path.join(work, "feed")
    # Deliver the feed in three files, newest first, with a restart between.
    parts = feed.randomSplit([1.0, 1.0, 1.0], seed=5)
    parts[2].write.parquet(os.path.join(folder, "p0"))
    target, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    run_odds_upsert(spark, folder + "/*", target, ckpt, max_files=1)
    parts[0].write.parquet(os.path.join(folder, "p1"))
    parts[1].write.parquet(os.path.join(folder, "p2"))
    out = run_odds_upsert(spark, folder + "/*", target, ckpt, max_files=1)
    want = current_odds(clean_odds(feed, None, None)).select(*out.columns)
    assert out.count() == want.count()
    assert out.exceptAll(want).count() == 0


def test_ev_stream_matches_batch(spark):
    from oddsframe.operators import requests as rq
    data_dir = os.path.join(data_root(), "sf0.01")
    work = tempfile.mkdtemp(prefix="ev-")
    out = run_ev_pricing(spark, data_dir, os.path.join(work, "t"), os.path.join(work, "c"),
                         file_glob="bet_requests.parquet")
    again = run_ev_pricing(spark, data_dir, os.path.join(work, "t"), os.path.join(work, "c"),
                           file_glob="bet_requests.parquet")
    batch = rq.price_ev_requests(rq.validate_requests(spark.read.parquet(
        os.path.join(data_dir, "bet_requests.parquet"))))
    assert out.count() == again.count() == batch.count()
    assert out.exceptAll(batch.select(*out.columns)).count() == 0


def test_live_odds_restart_with_repeats_equals_batch(spark):
    """Bets that arrive late, twice and over several runs count once."""
    from oddsframe.streaming.live_odds import hourly_odds, run_live_odds

    bets = spark.read.parquet(os.path.join(data_root(), "sf0.001", "wagers.parquet"))
    work = tempfile.mkdtemp(prefix="live-")
    folder, target, ckpt = (os.path.join(work, part) for part in ("feed", "table", "ckpt"))
    late, early = bets.randomSplit([1.0, 1.0], seed=3)
    early.write.parquet(os.path.join(folder, "p0"))
    run_live_odds(spark, folder + "/*", target, ckpt, max_files=1)
    late.unionByName(early.limit(100)).write.parquet(os.path.join(folder, "p1"))
    for _ in range(2):
        got = run_live_odds(spark, folder + "/*", target, ckpt, max_files=1)
        want = hourly_odds(bets)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0


def test_streams_without_any_file_yet_give_empty_tables(spark):
    from oddsframe.streaming.live_odds import LIVE_COLUMNS, run_live_odds
    from oddsframe.streaming.odds_upsert import CURRENT_COLUMNS

    for run, columns in ((run_live_odds, LIVE_COLUMNS), (run_odds_upsert, CURRENT_COLUMNS)):
        work = tempfile.mkdtemp(prefix="none-")
        os.mkdir(os.path.join(work, "feed"))
        out = run(spark, os.path.join(work, "feed"), os.path.join(work, "table"), os.path.join(work, "ckpt"))
        assert out.columns == columns
        assert out.count() == 0
