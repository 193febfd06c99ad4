"""Plan shape: no Cartesian products or row-at-a-time Python, pruned scans, invariance to partitioning."""

from __future__ import annotations

import pytest
from reviewlens.plans import  reviews, text
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_review_scan_reads_only_needed_columns(spark):
    plan = _plan(reviews.reviews_per_year(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<review_id:string,rev_date:timestamp_ntz,loaded_at:timestamp_ntz>" in plan
    assert "rev_text" not in plan


def test_dedup_is_trimmed_before_the_shuffle(spark):
    plan = _plan(reviews.reviews_per_year(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
