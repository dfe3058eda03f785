"""Physical plans: built-in expressions only, no cartesian products, pruned and filtered scans."""

import pytest

from seatwise.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


REPORTS = [
    "seat_last_used", "seat_idle_counts", "idle_subscriptions", "active_idle_subscriptions",
    "category_overlaps", "overlap_groups", "duplicate_keys", "orphan_rows", "invalid_values",
    "unseated_usage", "cross_team_seats", "idle_seat_details", "late_usage_corrections",
    "monthly_waste_history", "idle_threshold_sweep", "flag_dry_run", "approx_active_users_by_tool",
    "approx_idle_days_quantiles", "wasted_spend_by_category",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian_product(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_idle_counts_read_three_columns_and_push_the_cutoff(spark, root):
    text = plan_text(jobs.seat_idle_counts(spark, root))
    scans = [line for line in text.splitlines() if "usage_events" in line and "FileScan" in line]
    assert scans, text
    scan = scans[0]
    assert "ReadSchema: struct<subscription_id:bigint,user_id:bigint,event_date:date>" in scan
    assert "GreaterThanOrEqual(event_date,2026-05-01)" in scan


def test_pre_aggregation_before_the_seat_join(spark, root):
    text = plan_text(jobs.seat_last_used(spark, root))
    assert "partial_max(event_date" in text


def test_overlap_pairs_join_on_team_and_category(spark, root):
    text = plan_text(jobs.category_overlaps(spark, root))
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text
    assert "collate(category" in text
