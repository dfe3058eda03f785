"""Idle reports at several dates or thresholds, each in one distributed pass.

Evaluating many audit days one after another would scan the usage log once
per day.  Instead every event is turned into a mask with one bit per audit day
on which it makes its seat count as used.  One aggregation combines the masks
of each seat; a second counts seats per subscription and day.  More days than a
mask has bits get further masks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.columns import (
    ACTIVE,
    DEFAULT_DAYS,
    as_date,
    has_status,
    money_total,
    prorated_amount,
)
from seatwise.operators.reports import idle_subscriptions
from seatwise.operators.usage import seat_last_used, seat_pairs
from seatwise.schemas import SEAT_KEY

K = SEAT_KEY
DAYS_PER_MASK = 63  # bits of a bigint without its sign


def month_ends(first, last) -> list[dt.date]:
    """Last days of every month from the month of `first` to the month of `last`."""
    first, last = as_date(first), as_date(last)
    out = []
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        year, month = nxt.year, nxt.month
    return out


def day_range(start, end) -> list[dt.date]:
    start, end = as_date(start), as_date(end)
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def idle_counts_by_day(
    seats: DataFrame, events: DataFrame, eval_days, days: int = DEFAULT_DAYS
) -> DataFrame:
    """(subscription_id, as_of, total_seats, idle_seats) for every seated subscription and day.

    On each day d a seat counts as used when it has an event dated in
    [d - days, d]: usage after d is not known yet on that day.
    """
    eval_days = sorted({as_date(d) for d in eval_days})
    first, last = eval_days[0] - dt.timedelta(days=days), eval_days[-1]
    calendar = day_range(first, last)
    place = F.date_diff("event_date", F.lit(first))
    masks, used_on = [], []
    for start in range(0, len(eval_days), DAYS_PER_MASK):
        name, some = f"_mask{start}", eval_days[start : start + DAYS_PER_MASK]
        bits = [sum(1 << i for i, d in enumerate(some) if 0 <= (d - e).days <= days) for e in calendar]
        masks.append(F.bit_or(F.get(F.lit(bits).cast("array<bigint>"), place)).alias(name))
        used_on += [F.count_if(F.col(name).bitwiseAND(F.lit(1 << i)) != 0) for i in range(len(some))]
    used = events.where(F.col("user_id").isNotNull() & F.col("event_date").between(F.lit(first), F.lit(last)))
    counts = (
        seat_pairs(seats)
        .join(used.groupBy(*K).agg(*masks), K, "left")
        .groupBy("subscription_id")
        .agg(F.count(F.lit(1)).alias("total_seats"), F.array(*used_on).alias("_used"))
    )
    by_day = F.explode(F.map_from_arrays(F.lit(eval_days), "_used")).alias("as_of", "_used_seats")
    return counts.select("subscription_id", "total_seats", by_day).select(
        "subscription_id", "as_of", "total_seats", (F.col("total_seats") - F.col("_used_seats")).alias("idle_seats")
    )


def _dates_frame(spark: SparkSession, dates, name: str) -> DataFrame:
    return spark.createDataFrame([(as_date(d),) for d in dates], f"{name} date")


def point_in_time_audit(
    subscriptions: DataFrame,
    tools: DataFrame,
    seats: DataFrame,
    events: DataFrame,
    as_of,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """The idle report as it stood on `as_of`, from usage dated up to that day."""
    known = events.where(F.col("event_date") <= F.lit(as_date(as_of)))
    return idle_subscriptions(subscriptions, tools, seats, known, as_of, days)


def monthly_waste_history(
    subscriptions: DataFrame,
    tools: DataFrame,
    seats: DataFrame,
    events: DataFrame,
    first="2025-08-31",
    last="2026-06-30",
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Idle subscriptions, idle seats and total waste at every month end in a range.

    Each month end uses only usage dated up to that day; subscriptions and
    seats are taken as stored.
    """
    dates = month_ends(first, last)
    counts = idle_counts_by_day(seats, events, dates, days)
    per_sub = (
        counts.where(F.col("idle_seats") > 0)
        .join(subscriptions.select("subscription_id", "tool_id", "monthly_cost", "seats_purchased"), "subscription_id")
        .join(tools.select("tool_id"), "tool_id", "left_semi")
        .select(
            "as_of",
            "idle_seats",
            prorated_amount("monthly_cost", "idle_seats", "seats_purchased").alias("_waste"),
        )
    )
    totals = per_sub.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("idle_subscriptions"),
        F.sum("idle_seats").alias("idle_seats"),
        money_total(F.sum("_waste")).alias("total_wasted_spend"),
    )
    return (
        _dates_frame(subscriptions.sparkSession, dates, "as_of")
        .join(totals, "as_of", "left")
        .select(
            "as_of",
            F.coalesce("idle_subscriptions", F.lit(0).cast("bigint")).alias("idle_subscriptions"),
            F.coalesce("idle_seats", F.lit(0).cast("bigint")).alias("idle_seats"),
            money_total("total_wasted_spend").alias("total_wasted_spend"),
        )
        .orderBy("as_of")
    )


def idle_threshold_sweep(
    subscriptions: DataFrame,
    tools: DataFrame,
    seats: DataFrame,
    events: DataFrame,
    as_of=None,
    thresholds=(30, 60, 90, 180),
) -> DataFrame:
    """Idle subscriptions, idle seats and total waste at several idle thresholds.

    The last day of use of every seat is computed once; each threshold is a
    cutoff applied to it.  Usage before the earliest cutoff is not read: a seat
    without later usage is idle at every threshold.
    """
    day = as_date(as_of)
    spark = subscriptions.sparkSession
    earliest = day - dt.timedelta(days=max(map(int, thresholds)))
    last = seat_last_used(seats, events.where(F.col("event_date") >= F.lit(earliest)))
    cuts = F.array(
        *[F.struct(F.lit(int(t)).alias("days"), F.lit(day - dt.timedelta(days=int(t))).alias("cutoff")) for t in thresholds]
    )
    per_sub = (
        last.select("subscription_id", "last_used_date", F.explode(cuts).alias("_t"))
        .groupBy("subscription_id", F.col("_t.days").alias("days"))
        .agg(
            F.count_if(
                F.col("last_used_date").isNull() | (F.col("last_used_date") < F.col("_t.cutoff"))
            ).alias("idle_seats")
        )
        .where(F.col("idle_seats") > 0)
        .join(subscriptions.select("subscription_id", "tool_id", "monthly_cost", "seats_purchased"), "subscription_id")
        .join(tools.select("tool_id"), "tool_id", "left_semi")
        .select(
            "days",
            "idle_seats",
            prorated_amount("monthly_cost", "idle_seats", "seats_purchased").alias("_waste"),
        )
    )
    totals = per_sub.groupBy("days").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.sum("idle_seats").alias("idle_seats"),
        money_total(F.sum("_waste")).alias("total_wasted_spend"),
    )
    grid = spark.createDataFrame([(int(t),) for t in thresholds], "days int")
    return (
        grid.join(totals, "days", "left")
        .select(
            "days",
            F.coalesce("subscriptions", F.lit(0).cast("bigint")).alias("subscriptions"),
            F.coalesce("idle_seats", F.lit(0).cast("bigint")).alias("idle_seats"),
            money_total("total_wasted_spend").alias("total_wasted_spend"),
        )
        .orderBy("days")
    )


def replay_flag_days(
    subscriptions: DataFrame,
    seats: DataFrame,
    events: DataFrame,
    start,
    end,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Day on which a nightly flagging run would first move each subscription to review.

    One run per day d from start to end, on the previous night's snapshot, with
    as_of d and only usage dated up to d.  Flagging only ever moves ACTIVE to
    UNDER_REVIEW and candidates do not depend on status, so the sequence of
    runs flags every initially active subscription on the first day it is a
    candidate, and no other.  That day is found for all subscriptions at once.
    """
    counts = idle_counts_by_day(seats, events, day_range(start, end), days)
    first = (
        counts.where(F.col("idle_seats") * 2 >= F.col("total_seats"))
        .groupBy("subscription_id")
        .agg(F.min("as_of").alias("flagged_on"))
    )
    active = subscriptions.where(has_status(ACTIVE)).select("subscription_id")
    return active.join(first, "subscription_id").select("subscription_id", "flagged_on")


def seat_utilisation_history(
    seats: DataFrame,
    events: DataFrame,
    first="2025-08-31",
    last="2026-06-30",
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Per seated subscription and month end: seats, seats used in the window, and the share used.

    A seat counts as used on a month end when it has an event dated in the
    `days` days up to that day, from the usage known on that day.
    """
    counts = idle_counts_by_day(seats, events, month_ends(first, last), days)
    used = F.col("total_seats") - F.col("idle_seats")
    return counts.select(
        "subscription_id",
        "as_of",
        "total_seats",
        used.alias("used_seats"),
        (used / F.col("total_seats")).cast("double").alias("utilisation"),
    )
