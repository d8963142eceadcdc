"""Staging of CSV feeds made up for this test."""

from __future__ import annotations

import pytest
from oddsframe.sources import tables
from oddsframe.sources.tables import write_csv


def test_large_feeds_are_written_to_many_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_CSV_FILE", 10)
    back = write_csv(spark.range(95).coalesce(1).selectExpr("concat(id, '\n') AS x"), f"{tmp_path}/x")
    assert len(back.inputFiles()) == 10 and {r.x for r in back.collect()} == {f"{i}\n" for i in range(95)}
