"""Seat usage: last day of use, idle seats per subscription, review candidates.

A seat is the pair (subscription_id, user_id); repeated seat rows and a pair
held under two seat ids count once.  Any event counts as use, whatever its
type or date, including dates after the audit day; events without a user or
whose pair holds no seat contribute nothing.  A seat is idle when it was never
used or last used before `as_of - days` (the cutoff day itself is recent use).

Plans aggregate the usage log before joining it to seats: the partial
aggregate leaves at most one row per seat per task, so a subscription holding
a large share of all events does not skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.columns import DEFAULT_AS_OF, DEFAULT_DAYS, as_date, cutoff_date
from seatwise.schemas import SEAT_KEY

K = SEAT_KEY


def seat_pairs(seats: DataFrame) -> DataFrame:
    """Distinct (subscription_id, user_id) pairs of the seat table."""
    return seats.select(*K).distinct()


def seat_last_used(seats: DataFrame, events: DataFrame) -> DataFrame:
    """Latest event_date of every seat pair, null when the seat was never used.

    Columns: subscription_id, user_id, last_used_date.
    """
    last = (
        events.where(F.col("user_id").isNotNull())
        .groupBy(*K)
        .agg(F.max("event_date").alias("last_used_date"))
    )
    return seat_pairs(seats).join(last, K, "left").select(*K, "last_used_date")


def recently_used_pairs(events: DataFrame, cutoff) -> DataFrame:
    """Pairs with at least one event on or after `cutoff` (a Python date).

    The date filter is a literal, so it reaches the Parquet scan and skips
    row groups of older usage.
    """
    return (
        events.where(F.col("user_id").isNotNull() & (F.col("event_date") >= F.lit(cutoff)))
        .select(*K)
        .distinct()
    )


def seat_idle_counts(
    seats: DataFrame, events: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Per subscription with seats: total_seats (distinct pairs) and idle_seats.

    Only the existence of an event on or after the cutoff matters, so only
    recent events are read.
    """
    cutoff = cutoff_date(as_of, days)
    used = recently_used_pairs(events, cutoff).withColumn("_used", F.lit(True))
    flags = seat_pairs(seats).join(used, K, "left")
    return flags.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("total_seats"),
        F.count_if(F.col("_used").isNull()).alias("idle_seats"),
    )


def review_candidates(
    seats: DataFrame,
    events: DataFrame,
    as_of=DEFAULT_AS_OF,
    days: int = DEFAULT_DAYS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Subscriptions, of any status, with at least half of their seats idle.

    Exactly half qualifies.  Pass precomputed `counts` (seat_idle_counts) to
    share them with other reports of the same run.
    """
    if counts is None:
        counts = seat_idle_counts(seats, events, as_of, days)
    return counts.where(F.col("idle_seats") * 2 >= F.col("total_seats")).select(
        "subscription_id", "total_seats", "idle_seats"
    )


def idle_seats(
    seats: DataFrame, events: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Idle seat pairs with their last_used_date (null when never used)."""
    cutoff = cutoff_date(as_of, days)
    last = seat_last_used(seats, events)
    return last.where(
        F.col("last_used_date").isNull() | (F.col("last_used_date") < F.lit(cutoff))
    )


def unseated_usage(events: DataFrame, seats: DataFrame) -> DataFrame:
    """Usage by people without a seat on the subscription they use.

    One row per (subscription_id, user_id) pair with a user and no seat row:
    n_events (distinct event ids), first_date, last_date.  Events are
    aggregated per pair before the anti-join, so the join sees one row per pair
    and a heavy sender (an integration account) does not skew it.
    """
    per_pair = (
        events.where(F.col("user_id").isNotNull())
        .groupBy(*K)
        .agg(
            F.count_distinct("event_id").alias("n_events"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )
    return per_pair.join(seat_pairs(seats), K, "left_anti").select(
        *K, "n_events", "first_date", "last_date"
    )


def late_usage_corrections(
    seats: DataFrame, events: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Seats whose idle verdict at `as_of` changes once late-reported usage arrives.

    last_on_time uses only events received before the day after as_of began
    (UTC); last_final uses all events.  Both maxima come from one aggregation.
    """
    from seatwise.functions.columns import utc_midnight_after

    cutoff = F.lit(cutoff_date(as_of, days))
    deadline = utc_midnight_after(as_date(as_of))
    last = (
        events.where(F.col("user_id").isNotNull())
        .groupBy(*K)
        .agg(
            F.max(F.when(F.col("received_at") < deadline, F.col("event_date"))).alias(
                "last_on_time"
            ),
            F.max("event_date").alias("last_final"),
        )
    )
    out = seat_pairs(seats).join(last, K, "left").select(
        *K,
        "last_on_time",
        "last_final",
        (F.col("last_on_time").isNull() | (F.col("last_on_time") < cutoff)).alias("idle_on_time"),
        (F.col("last_final").isNull() | (F.col("last_final") < cutoff)).alias("idle_final"),
    )
    return out.where(F.col("idle_on_time") != F.col("idle_final"))


def dedupe_usage_events(events: DataFrame) -> DataFrame:
    """One row per event_id; rows sharing an event_id are copies of one event.

    Rows are dealt out by event first: copies are rare, so looking for them in each
    part of the log as it is read would sort it twice and leave nearly all rows.
    """
    return events.repartition("event_id").dropDuplicates(["event_id"])


def daily_usage_summary(events: DataFrame) -> DataFrame:
    """One row per (subscription_id, user_id, event_date): n_events and first_received_at.

    Copies of an event count once.  Read with first_received_at as received_at,
    the summary gives every last-use and idle report the same rows as the log,
    so raw events can be archived.  Events without a user keep rows of their own.
    """
    return events.groupBy(*K, "event_date").agg(
        F.count_distinct("event_id").alias("n_events"),
        F.min("received_at").alias("first_received_at"),
    )


__all__ = [
    "DEFAULT_AS_OF",
    "seat_pairs",
    "seat_last_used",
    "recently_used_pairs",
    "seat_idle_counts",
    "review_candidates",
    "idle_seats",
    "unseated_usage",
    "late_usage_corrections",
    "dedupe_usage_events",
    "daily_usage_summary",
]


def delivery_lag_profile(events: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """How many days after their day of use events arrive, to size late-data windows.

    One row per lag in days (received_at's UTC day minus event_date): events,
    the number of distinct events with that lag, and cumulative_share, the
    share of all events arriving within that many days.  Copies of an event
    share its lag, so a distinct count per lag counts each event once.
    """
    received_day = F.to_date(F.to_utc_timestamp(F.col("received_at"), session_time_zone))
    per_lag = events.groupBy(F.datediff(received_day, F.col("event_date")).alias("lag_days")).agg(
        F.count_distinct("event_id").alias("events")
    )
    from pyspark.sql import Window

    # One row per distinct lag: a small, bounded window.
    running = F.sum("events").over(Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("events").over(Window.partitionBy(F.lit(1)))
    return per_lag.select(
        "lag_days", "events", (running / total).cast("double").alias("cumulative_share")
    ).orderBy("lag_days")
