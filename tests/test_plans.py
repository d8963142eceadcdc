"""Physical plans of the main jobs: no row-at-a-time Python, no global
single-partition exchange, and pruned scans."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from oddsframe.plans import etl_jobs as etl
from oddsframe.plans import market_jobs as mk
from oddsframe.plans import report_jobs as rep

JOBS = {
    "house_edge": rep.house_edge_job,
    "outcome_labels": etl.outcome_labels_job,
    "public_sentiment": rep.public_sentiment_job,
    "flat_stake_roi": rep.flat_stake_roi_job,
    "strategy_equity_curve": rep.strategy_equity_curve_job,
    "shot_profiles": etl.shot_profiles_job,
    "ev_simulation": mk.value_bet_flags_job,
    "roc_auc": mk.roc_auc_job,
    "trailing_form": etl.trailing_form_job,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_row_python_and_no_single_partition(spark, name):
    lines = _plan(JOBS[name](spark, os.path.join(data_root(), "sf0.01"))).splitlines()
    assert not any("BatchEvalPython" in line for line in lines)
    # A single-partition exchange may only carry aggregated rows (partial
    # results of a global aggregate, or one summary row per scan
    # partition), never raw rows.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1]
            assert "HashAggregate(keys=[]" in below or "HashAggregate(keys=[_part" in below, line


def test_shot_scan_reads_only_needed_columns(spark):
    plan = _plan(etl.shot_profiles_job(spark, os.path.join(data_root(), "sf0.01")))
    assert "PLAYER_NAME" not in plan and "ACTION_TYPE" not in plan
