"""Subscription changes and seat removals applied as they arrive.

Both streams are reduced by a stateful operator (latest change per
subscription; distinct removed pairs) whose state survives restarts in the
checkpoint folder.  Each micro-batch appends its rows, and the current tables
are merged on read from the starting tables and all appended rows.  Taking the latest change, or the union of removed pairs, is
insensitive to arrival order and to replayed batches, so each change and each
request takes effect once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatwise.operators.changes import latest_changes, upsert_subscriptions
from seatwise.operators.transitions import SeatRemoval, remove_seats
from seatwise.schemas import SCHEMAS, SEAT_KEY, SUBSCRIPTION_UPDATES
from seatwise.sources import files
from seatwise.streaming.seat_usage import start_appending


def start_subscription_upserts(
    stream: DataFrame, changes_path: str, checkpoint_path: str, processing_time: str | None = None
) -> StreamingQuery:
    """Keep the latest change of every subscription seen in the feed."""
    cols = SUBSCRIPTION_UPDATES.fieldNames()
    latest = stream.groupBy("subscription_id").agg(
        F.max_by(F.struct(*cols), F.struct("changed_at", "change_id")).alias("_row")
    ).select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    return start_appending(latest, changes_path, checkpoint_path, "update", processing_time)


def current_subscriptions(spark: SparkSession, base: DataFrame, changes_path: str) -> DataFrame:
    """The starting subscriptions with every change applied so far."""
    if not files.exists(spark, changes_path):
        return base
    changes = spark.read.schema(SUBSCRIPTION_UPDATES).parquet(changes_path)
    return upsert_subscriptions(base, latest_changes(changes))


def start_seat_removals(
    stream: DataFrame, removed_path: str, checkpoint_path: str, processing_time: str | None = None
) -> StreamingQuery:
    """Record every distinct (subscription_id, user_id) pair whose removal was requested.

    The stateful de-duplication emits each pair once, however often it is
    requested.  A trigger only appends its new pairs; the remaining seats and the
    subscriptions they empty are written by `publish_after_removals`.
    """
    pairs = stream.select(*SEAT_KEY).dropDuplicates(SEAT_KEY)
    return start_appending(pairs, removed_path, checkpoint_path, "append", processing_time)


def publish_after_removals(
    spark: SparkSession, subscriptions: DataFrame, seats: DataFrame, removed_path: str, out_path: str
) -> dict[str, DataFrame]:
    """Write the remaining seats, the emptied subscriptions and all subscriptions after every removal so far.

    `out_path` must be a new folder; run it at the end of the input or on any
    schedule, independently of the trigger interval.
    """
    result = current_after_removals(spark, subscriptions, seats, removed_path)
    result.seats.write.parquet(f"{out_path}/subscription_seats")
    result.subscriptions.write.parquet(f"{out_path}/subscriptions")
    result.emptied.write.parquet(f"{out_path}/emptied_subscriptions")
    return {
        "subscription_seats": spark.read.schema(SCHEMAS["subscription_seats"]).parquet(f"{out_path}/subscription_seats"),
        "subscriptions": spark.read.schema(SCHEMAS["subscriptions"]).parquet(f"{out_path}/subscriptions"),
        "emptied_subscriptions": spark.read.schema("subscription_id bigint").parquet(f"{out_path}/emptied_subscriptions"),
    }


def current_after_removals(
    spark: SparkSession, subscriptions: DataFrame, seats: DataFrame, removed_path: str
) -> SeatRemoval:
    """Subscriptions and remaining seats after every removal recorded so far."""
    if files.exists(spark, removed_path):
        removed = spark.read.parquet(removed_path).select(*SEAT_KEY)
    else:
        removed = spark.createDataFrame([], "subscription_id bigint, user_id bigint")
    return remove_seats(subscriptions, seats, removed)
