"""Physical-plan properties: pruned scans, single-pass reports, shuffles only where needed."""

from __future__ import annotations

from botsift.plans import activity as A
from botsift.plans import posts as P


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(P.sentiment_comparison(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan, plan
    assert "row_id" not in scan[0] and "ingested_at" not in scan[0] and "lang" not in scan[0]
    assert "EvalPython" not in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_bot_counts_is_one_scan_and_one_aggregation(spark, sf_dir):
    plan = _plan(P.bot_counts(spark, sf_dir))
    assert plan.count("Exchange") <= 1
    assert "Join" not in plan


def test_dedupe_uses_no_window_partitioned_by_the_post_id(spark, sf_dir):
    plan = _plan(A.dedupe_posts(spark, sf_dir))
    assert "Window" not in plan
    assert "Aggregate" in plan


def test_asof_lookup_has_no_window_over_the_whole_account(spark, sf_dir):
    plan = _plan(A.asof_author_profile(spark, sf_dir))
    for line in plan.splitlines():
        if line.strip().startswith("Window ") or "+- Window" in line:
            assert "_b" in line, line
