"""Approximate aggregates for sizing licences and choosing idle thresholds.

Both use mergeable sketches, so partial aggregation happens before any
shuffle and a hot key costs one sketch per task, not one row per event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.columns import DEFAULT_AS_OF, DEFAULT_DAYS, as_date, category_key
from seatwise.operators.usage import seat_last_used

# HyperLogLog precision: 2^14 buckets, a relative standard error near 0.8%.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: error at most 1/10000 of the rank.
PERCENTILE_ACCURACY = 10000


def approx_active_users_by_tool(
    events: DataFrame,
    subscriptions: DataFrame,
    tools: DataFrame,
    as_of=DEFAULT_AS_OF,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Estimated distinct users per tool with an event in [as_of - days, as_of].

    Events are first reduced to one HLL sketch per subscription, the sketches
    are joined to their subscription's tool and unioned per tool.  Repeated
    events change nothing.
    """
    day = as_date(as_of)
    start = day - dt.timedelta(days=int(days))
    per_sub = (
        events.where(
            F.col("user_id").isNotNull()
            & (F.col("event_date") >= F.lit(start))
            & (F.col("event_date") <= F.lit(day))
        )
        .groupBy("subscription_id")
        .agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("_sketch"))
    )
    per_tool = (
        per_sub.join(subscriptions.select("subscription_id", "tool_id"), "subscription_id")
        .groupBy("tool_id")
        .agg(F.hll_union_agg("_sketch", True).alias("_sketch"))
    )
    return per_tool.join(tools.select("tool_id", "tool_name"), "tool_id", "left").select(
        "tool_id",
        "tool_name",
        F.hll_sketch_estimate("_sketch").cast("double").alias("active_users"),
    )


def approx_idle_days_quantiles(
    seats: DataFrame,
    events: DataFrame,
    subscriptions: DataFrame,
    tools: DataFrame,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Approximate median and 90th percentile of days since last use, per category.

    Seats never used are left out; categories are grouped with case and
    accents ignored and named by their smallest spelling in the catalogue.
    """
    day = F.lit(as_date(as_of))
    used = seat_last_used(seats, events).where(F.col("last_used_date").isNotNull())
    with_category = (
        used.join(subscriptions.select("subscription_id", "tool_id"), "subscription_id")
        .join(tools.select("tool_id", "category"), "tool_id")
        .select(
            category_key("category").alias("_key"),
            F.datediff(day, F.col("last_used_date")).alias("days_since_use"),
        )
    )
    names = tools.groupBy(category_key("category").alias("_key")).agg(
        F.min("category").alias("category")
    )
    stats = with_category.groupBy("_key").agg(
        F.count(F.lit(1)).alias("seats"),
        F.percentile_approx("days_since_use", [0.5, 0.9], PERCENTILE_ACCURACY).alias("_q"),
    )
    return stats.join(names, "_key").select(
        "category",
        "seats",
        F.col("_q")[0].cast("double").alias("p50_days"),
        F.col("_q")[1].cast("double").alias("p90_days"),
    )
