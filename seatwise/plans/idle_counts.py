"""Idle counts kept up to date from what changed, without recounting the usage log.

What earlier usage, seats and removals mean for later days fits in one small row per
seat: the last day of use known, whether the seat was assigned, and whether it was
removed.  A refresh adds the rows that arrived since, in one aggregation, and stores the
result under its day for the next refresh.  Use from before the idle window is
forgotten, since days only go forward.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.columns import DEFAULT_DAYS, as_date, cutoff_date, utc_midnight_after
from seatwise.schemas import SEAT_KEY
from seatwise.sources import files

_STATE = "subscription_id bigint, user_id bigint, last_used_date date, seated boolean, removed boolean"


def _stored(spark: SparkSession, folder: str, as_of) -> tuple[str, DataFrame] | None:
    """The newest complete state from before `as_of`, with its day."""
    names = [n for n in files.list_names(spark, folder) if n[:10] < as_date(as_of).isoformat() and files.is_committed(spark, f"{folder}/{n}")]
    return (names[-1][:10], spark.read.schema(_STATE).parquet(f"{folder}/{names[-1]}")) if names else None


def refresh_idle_counts(
    seats: DataFrame, events: DataFrame, removals: DataFrame, folder: str, as_of, days: int = DEFAULT_DAYS
) -> DataFrame:
    """(subscription_id, total_seats, idle_seats) as of a day, from the newest state in `folder` and later rows.

    Counts usage received, seats assigned and removals requested by the end of `as_of`
    in UTC.  A removed seat stays removed.  Without an earlier state all rows are read.
    Days must go forward, with the same `days`; the state of `as_of` is stored in `folder`.
    """
    spark = seats.sparkSession
    known = _stored(spark, folder, as_of)

    def arrived(table: DataFrame, instant: str) -> DataFrame:
        rows = table.where(F.col(instant) < utc_midnight_after(as_of))
        return rows.where(F.col(instant) >= utc_midnight_after(known[0])) if known else rows

    assigned = seats.where(F.col("assigned_at") <= F.lit(as_date(as_of)))
    if known:
        assigned = assigned.where(F.col("assigned_at") > F.lit(as_date(known[0])))
    cutoff = F.lit(cutoff_date(as_of, days))
    no, yes, never = F.lit(False), F.lit(True), F.lit(None).cast("date")
    rows = [
        arrived(events, "received_at").where(F.col("user_id").isNotNull() & (F.col("event_date") >= cutoff))
        .select(*SEAT_KEY, F.col("event_date").alias("last_used_date"), no.alias("seated"), no.alias("removed")),
        assigned.select(*SEAT_KEY, never.alias("last_used_date"), yes.alias("seated"), no.alias("removed")),
        arrived(removals, "requested_at").select(*SEAT_KEY, never.alias("last_used_date"), no.alias("seated"), yes.alias("removed")),
    ]
    if known:
        rows.append(known[1])
    every = rows[0]
    for more in rows[1:]:
        every = every.unionByName(more)
    state = every.groupBy(*SEAT_KEY).agg(
        F.max(F.when(F.col("last_used_date") >= cutoff, F.col("last_used_date"))).alias("last_used_date"),
        F.bool_or("seated").alias("seated"), F.bool_or("removed").alias("removed"),
    ).where("seated or removed or last_used_date is not null")
    path = f"{folder}/{as_date(as_of).isoformat()}-{uuid.uuid4().hex[:12]}"  # a run stopped part way is ignored
    state.write.parquet(path)
    return spark.read.schema(_STATE).parquet(path).where("seated and not removed").groupBy("subscription_id").agg(
        F.count("*").alias("total_seats"), F.count_if(F.col("last_used_date").isNull()).alias("idle_seats"))
