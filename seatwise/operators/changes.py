"""Applying the subscription change feed: merge, append, new keys, seat provisioning.

Each feed row is the full new state of one subscription.  The latest change of
a subscription is the one with the greatest changed_at, ties broken by the
greater change_id.  It is found with `max_by` over a struct ordering, an
aggregate with a map-side partial step, so a subscription with very many
changes is reduced before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.columns import ACTIVE
from seatwise.operators.checks import OPTIONAL, WIDTHS
from seatwise.schemas import SUBSCRIPTION_COLUMNS


def latest_changes(updates: DataFrame) -> DataFrame:
    """One row per subscription_id: its latest change, all feed columns."""
    cols = updates.columns
    latest = updates.groupBy("subscription_id").agg(
        F.max_by(F.struct(*cols), F.struct("changed_at", "change_id")).alias("_row")
    )
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def new_subscription_changes(subscriptions: DataFrame, updates: DataFrame) -> DataFrame:
    """Latest change of every subscription_id not yet in subscriptions."""
    return latest_changes(
        updates.join(subscriptions.select("subscription_id"), "subscription_id", "left_anti")
    )


def upsert_subscriptions(subscriptions: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the change feed: changed rows take their latest change, new ones are added.

    Rows without a change are kept exactly as stored; cancelling is a change
    whose status is CANCELLED.  Applying the same feed twice gives the same
    table.
    """
    latest = latest_changes(updates).select(*SUBSCRIPTION_COLUMNS)
    unchanged = subscriptions.join(
        latest.select("subscription_id"), "subscription_id", "left_anti"
    ).select(*SUBSCRIPTION_COLUMNS)
    return unchanged.unionByName(latest)


def append_batch(subscriptions: DataFrame, updates: DataFrame) -> DataFrame:
    """The batch of new subscriptions with omitted columns defaulted.

    Only team_id, tool_id, plan_name, monthly_cost and start_date are taken
    from the feed; seats_purchased defaults to 1 and status to ACTIVE.
    """
    new = new_subscription_changes(subscriptions, updates)
    return new.select(
        "subscription_id",
        "team_id",
        "tool_id",
        "plan_name",
        "monthly_cost",
        F.lit(1).cast("int").alias("seats_purchased"),
        "start_date",
        F.lit(ACTIVE).alias("status"),
    )


def batch_violations(
    batch: DataFrame, subscriptions: DataFrame, teams: DataFrame, tools: DataFrame
) -> DataFrame:
    """Table rules a batch of subscriptions would break: (rule, key, n_rows).

    Keys are checked over the stored rows plus the batch; a key counts when a
    batch row is among its holders.  References, required values and widths
    are checked on the batch rows.
    """
    tagged = subscriptions.select(*SUBSCRIPTION_COLUMNS).withColumn("_new", F.lit(False)).unionByName(
        batch.select(*SUBSCRIPTION_COLUMNS).withColumn("_new", F.lit(True))
    )
    parts = []
    for cols in (["subscription_id"], ["team_id", "tool_id"]):
        parts.append(
            tagged.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max(F.col("_new").cast("int")).alias("_has_new"))
            .where((F.col("n_rows") > 1) & (F.col("_has_new") == 1))
            .select(
                F.lit("duplicate:" + "+".join(cols)).alias("rule"),
                F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key"),
                "n_rows",
            )
        )
    for col, parent, pk in (("team_id", teams, "team_id"), ("tool_id", tools, "tool_id")):
        parts.append(
            batch.where(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .join(parent.select(F.col(pk).alias(col)), col, "left_anti")
            .select(F.lit(f"orphan:{col}").alias("rule"), F.col(col).cast("string").alias("key"), "n_rows")
        )
    checks = [
        F.when(F.col(c).isNull(), F.lit(f"null:{c}"))
        for c in SUBSCRIPTION_COLUMNS
        if c not in OPTIONAL["subscriptions"]
    ] + [
        F.when(F.length(F.col(c)) > w, F.lit(f"width:{c}"))
        for c, w in WIDTHS["subscriptions"].items()
    ]
    parts.append(
        batch.select(
            F.col("subscription_id").cast("string").alias("key"),
            F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("rule"),
        )
        .groupBy("rule", "key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("rule", "key", "n_rows")
    )
    return reduce(lambda a, b: a.unionByName(b), parts)


def subscription_history(subscriptions: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state a subscription had, numbered, with the time it held: [valid_from, valid_to).

    The first state is the stored row, if there is one (valid_from null); each
    change adds one, of several at the same time only the one with the greatest
    change_id.  valid_to is null for the current state.

    States are ordered within periods of 30 days, and a short list of periods
    per subscription joins them up, so a subscription with very many changes is
    not sorted in one task.
    """
    changed = updates.groupBy("subscription_id", "changed_at").agg(
        F.max_by(F.struct(*[c for c in SUBSCRIPTION_COLUMNS if c != "subscription_id"]), "change_id").alias("_row")
    ).select("subscription_id", "_row.*", F.col("changed_at").alias("valid_from"))
    stored = subscriptions.select(*SUBSCRIPTION_COLUMNS).distinct().withColumn("valid_from", F.lit(None).cast("timestamp"))
    states = stored.unionByName(changed).withColumn("_period", F.floor(F.unix_timestamp("valid_from") / (30 * 86400)))

    by_period = Window.partitionBy("subscription_id").orderBy(F.col("_period").asc_nulls_first())
    periods = states.groupBy("subscription_id", "_period").agg(
        F.count(F.lit(1)).alias("_n"), F.min("valid_from").alias("_first")
    ).select(
        F.col("subscription_id").alias("_id"),
        F.col("_period").alias("_of"),
        F.coalesce(F.sum("_n").over(by_period.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(by_period).alias("_next"),
    )
    in_period = Window.partitionBy("subscription_id", "_period").orderBy("valid_from")
    return (
        states.withColumn("_at", F.row_number().over(in_period))
        .withColumn("_to", F.lead("valid_from").over(in_period))
        .join(periods, (F.col("subscription_id") == F.col("_id")) & F.col("_period").eqNullSafe(F.col("_of")))
        .select(
            "subscription_id",
            (F.col("_before") + F.col("_at")).cast("int").alias("version"),
            *[c for c in SUBSCRIPTION_COLUMNS if c != "subscription_id"],
            "valid_from",
            F.coalesce("_to", "_next").alias("valid_to"),
        )
    )


def assign_keys(subscriptions: DataFrame, updates: DataFrame, partitions: int | None = None) -> DataFrame:
    """Give the new subscriptions of the feed dense ids after the largest id in use.

    New rows are the distinct change_ids whose subscription_id is absent from
    subscriptions.  Ordered by changed_at, then change_id, they get m+1, m+2,
    ... where m is the greatest stored subscription_id.  The numbering is
    distributed: rows are range-partitioned on the order, the partitioning is
    checkpointed so it cannot change between the two uses below, each
    partition numbers its own rows, and a running total of the per-partition
    counts (one row per partition) gives each partition its offset.
    """
    from seatwise.sources.workspace import ensure_checkpoint_dir

    spark = subscriptions.sparkSession
    ensure_checkpoint_dir(spark)
    new_rows = (
        updates.join(subscriptions.select("subscription_id"), "subscription_id", "left_anti")
        .select("change_id", "changed_at")
        .dropDuplicates(["change_id"])
    )
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        new_rows.repartitionByRange(n, "changed_at", "change_id")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("_part").orderBy("changed_at", "change_id")
    numbered = ordered.withColumn("_local", F.row_number().over(local))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    top = subscriptions.agg(F.max("subscription_id")).first()[0] or 0
    # One row per partition: a bounded broadcast.
    return numbered.join(F.broadcast(offsets), "_part").select(
        "change_id",
        (F.lit(top) + F.col("_offset") + F.col("_local")).cast("bigint").alias("new_id"),
    )


@dataclass
class Provisioning:
    """Seats for new subscriptions and the subscriptions sized to their head count."""

    seats: DataFrame
    subscriptions: DataFrame


def provision_seats(subscriptions: DataFrame, updates: DataFrame, users: DataFrame, day) -> Provisioning:
    """Seat every member of the paying team on each new subscription of the feed.

    seats_purchased of each new subscription becomes its number of seats
    (0 for a team without users).  The new subscriptions are few, so the join
    with users is broadcast on the new side when it is small enough.
    """
    from seatwise.functions.columns import as_date

    new = new_subscription_changes(subscriptions, updates).select(*SUBSCRIPTION_COLUMNS)
    seats = new.select("subscription_id", "team_id").join(
        users.select("user_id", "team_id"), "team_id"
    ).select("subscription_id", "user_id", F.lit(as_date(day)).alias("assigned_at"))
    head_count = seats.groupBy("subscription_id").agg(F.count(F.lit(1)).alias("_n"))
    sized = new.join(head_count, "subscription_id", "left").withColumn(
        "seats_purchased", F.coalesce(F.col("_n"), F.lit(0)).cast("int")
    ).select(*SUBSCRIPTION_COLUMNS)
    return Provisioning(seats, sized)


def renumber_new_subscriptions(
    subscriptions: DataFrame, updates: DataFrame, partitions: int | None = None
) -> DataFrame:
    """The feed's new subscriptions under ids continuing after the largest id in use.

    Each new subscription takes the id `assign_keys` gives its latest change;
    feed_subscription_id keeps the id it carried in the feed, so that child
    rows written against it (provisioned seats) are re-pointed with one join.
    """
    keys = assign_keys(subscriptions, updates, partitions)
    new = new_subscription_changes(subscriptions, updates)
    return new.join(keys, "change_id").select(
        F.col("new_id").alias("subscription_id"),
        *[c for c in SUBSCRIPTION_COLUMNS if c != "subscription_id"],
        F.col("subscription_id").alias("feed_subscription_id"),
    )


def repoint_children(children: DataFrame, renumbered: DataFrame) -> DataFrame:
    """Replace the feed's subscription ids of child rows with the new ids."""
    mapping = renumbered.select(
        F.col("feed_subscription_id").alias("subscription_id"), F.col("subscription_id").alias("_new_id")
    )
    cols = children.columns
    return children.join(mapping, "subscription_id").select(
        *[F.col("_new_id").alias(c) if c == "subscription_id" else F.col(c) for c in cols]
    )
