"""Status changes of subscriptions, each from one snapshot to a new one.

The functions return new DataFrames; writing them as a new snapshot version is
left to the caller (see `seatwise.sources.snapshots`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.columns import ACTIVE, UNDER_REVIEW, has_status
from seatwise.schemas import SEAT_COLUMNS, SEAT_KEY, SUBSCRIPTION_COLUMNS

K = SEAT_KEY


def _mark(subscriptions: DataFrame, ids: DataFrame, flag: str) -> DataFrame:
    marker = ids.select("subscription_id").distinct().withColumn(flag, F.lit(True))
    return subscriptions.join(marker, "subscription_id", "left")


def flag_dry_run(subscriptions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Active subscriptions among the review candidates, with their seat counts."""
    return (
        subscriptions.where(has_status(ACTIVE))
        .select("subscription_id", "team_id", "monthly_cost", "status")
        .join(candidates.select("subscription_id", "total_seats", "idle_seats"), "subscription_id")
    )


def flag_idle_subscriptions(subscriptions: DataFrame, candidates: DataFrame) -> DataFrame:
    """New subscriptions table: active review candidates become UNDER_REVIEW.

    Every other row and column is kept as stored.  Flagging never sets a status
    back, so a second run with the same candidates changes nothing.
    """
    marked = _mark(subscriptions, candidates, "_candidate")
    status = F.when(
        F.col("_candidate").isNotNull() & has_status(ACTIVE), F.lit(UNDER_REVIEW)
    ).otherwise(F.col("status"))
    return marked.withColumn("status", status).select(*SUBSCRIPTION_COLUMNS)


def status_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Subscriptions whose status differs between two snapshots."""
    old = before.select("subscription_id", F.col("status").alias("old_status"))
    new = after.select("subscription_id", F.col("status").alias("new_status"))
    return old.join(new, "subscription_id").where(
        ~F.col("old_status").eqNullSafe(F.col("new_status"))
    ).select("subscription_id", "old_status", "new_status")


def reset_status(subscriptions: DataFrame, only_under_review: bool = False) -> DataFrame:
    """Set every status, or only those under review, back to ACTIVE."""
    if only_under_review:
        status = F.when(has_status(UNDER_REVIEW), F.lit(ACTIVE)).otherwise(F.col("status"))
    else:
        status = F.lit(ACTIVE)
    return subscriptions.withColumn("status", status).select(*SUBSCRIPTION_COLUMNS)


@dataclass
class SeatRemoval:
    """Result of a batch of seat removals."""

    subscriptions: DataFrame
    seats: DataFrame
    emptied: DataFrame


def remove_seats(subscriptions: DataFrame, seats: DataFrame, removals: DataFrame) -> SeatRemoval:
    """Delete every seat row of the removed pairs; review subscriptions left without seats.

    A subscription is emptied when it had a seat row before and none after;
    it goes to UNDER_REVIEW whatever its status, CANCELLED included.  Pairs
    holding no seat and repeated requests change nothing.
    """
    removed = removals.select(*K).distinct().withColumn("_removed", F.lit(True))
    marked = seats.join(removed, K, "left")
    remaining = marked.where(F.col("_removed").isNull()).select(*SEAT_COLUMNS)
    emptied = (
        marked.groupBy("subscription_id")
        .agg(F.count_if(F.col("_removed").isNull()).alias("_kept"))
        .where(F.col("_kept") == 0)
        .select("subscription_id")
    )
    new_subs = _mark(subscriptions, emptied, "_emptied")
    new_subs = new_subs.withColumn(
        "status",
        F.when(F.col("_emptied").isNotNull(), F.lit(UNDER_REVIEW)).otherwise(F.col("status")),
    ).select(*SUBSCRIPTION_COLUMNS)
    return SeatRemoval(new_subs, remaining, emptied)
