"""Approximate aggregates stay within their stated error of the exact values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatwise.operators import approx
from seatwise.operators.usage import seat_last_used
from seatwise.functions.columns import category_key
from seatwise.sources.tables import read_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return read_tables(spark, f"{data_dir}/sf0.01")


def test_active_users_within_five_percent(t):
    day = dt.date(2026, 6, 30)
    got = {r.tool_id: r.active_users for r in approx.approx_active_users_by_tool(
        t["usage_events"].unionAll(t["usage_events"]), t["subscriptions"], t["tools"]).collect()}
    exact = (
        t["usage_events"].where(F.col("user_id").isNotNull() & F.col("event_date").between(day - dt.timedelta(days=60), day))
        .join(t["subscriptions"].select("subscription_id", "tool_id"), "subscription_id")
        .groupBy("tool_id").agg(F.count_distinct("user_id").alias("n")).collect()
    )
    assert set(got) == {r.tool_id for r in exact}
    for r in exact:
        assert abs(got[r.tool_id] - r.n) <= 0.05 * r.n


def test_idle_day_quantiles_within_rank_error(t):
    day = dt.date(2026, 6, 30)
    got = {r.category: r for r in approx.approx_idle_days_quantiles(
        t["subscription_seats"], t["usage_events"], t["subscriptions"], t["tools"]).collect()}
    names = t["tools"].groupBy(category_key("category").alias("_key")).agg(F.min("category").alias("category"))
    values = (
        seat_last_used(t["subscription_seats"], t["usage_events"]).where(F.col("last_used_date").isNotNull())
        .join(t["subscriptions"].select("subscription_id", "tool_id"), "subscription_id")
        .join(t["tools"].select("tool_id", "category"), "tool_id")
        .select(category_key("category").alias("_key"), F.datediff(F.lit(day), "last_used_date").alias("d"))
        .groupBy("_key").agg(F.sort_array(F.collect_list("d")).alias("ds"))
        .join(names, "_key").select("category", "ds").collect()
    )
    assert len(values) == len(got)
    for r in values:
        row = got[r.category]
        ds = r.ds
        assert row.seats == len(ds)
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days)):
            lo = ds[max(0, int((q - 0.01) * len(ds)) - 1)]
            hi = ds[min(len(ds) - 1, int((q + 0.01) * len(ds)))]
            assert lo <= v <= hi
