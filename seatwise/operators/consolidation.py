"""Where a team pays for several tools of one category: a small set that still serves everyone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.columns import DEFAULT_AS_OF, DEFAULT_DAYS, cutoff_date
from seatwise.operators.overlaps import overlap_members
from seatwise.operators.usage import recently_used_pairs, seat_pairs
from seatwise.schemas import SEAT_KEY


def tool_consolidation(
    subscriptions: DataFrame, tools: DataFrame, seats: DataFrame, events: DataFrame, folder: str,
    as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
) -> DataFrame:
    """One row per overlapping subscription: whether to keep it, and for whom.

    In every group of overlapping subscriptions, the one with the most active users
    not served yet is kept next (of equals the lower id), until all are served.
    keep_order is null for subscriptions that can go.  This greedy choice keeps at most
    about ln(users) times as many subscriptions as the smallest possible set.

    Users who are active on the same subscriptions are counted as one audience, so
    the rounds work on a table whose size depends on the subscriptions, not on the
    people.  All groups take a round at once; there are as many rounds as the
    largest kept set has members.  `folder` is a new folder for the rounds' tables.
    """
    spark = subscriptions.sparkSession
    members = overlap_members(subscriptions, tools)
    groups = members.groupBy("team_id", "category_key").agg(F.min("subscription_id").alias("group"))
    members = _written(
        members.join(groups, ["team_id", "category_key"]).select(
            "group", "subscription_id", "team_id", F.col("group_category").alias("category"), "tool_name", "monthly_cost"),
        f"{folder}/members")

    active = recently_used_pairs(events, cutoff_date(as_of, days)).join(seat_pairs(seats), SEAT_KEY, "left_semi")
    open_audiences = _written(
        active.join(members.select("group", "subscription_id"), "subscription_id")
        .groupBy("group", "user_id").agg(F.sort_array(F.collect_set("subscription_id")).alias("used"))
        .groupBy("group", "used").agg(F.count("*").alias("users")),
        f"{folder}/audiences")
    active_users = open_audiences.select(F.explode("used").alias("subscription_id"), "users").groupBy("subscription_id").agg(
        F.sum("users").alias("active_users"))

    kept = spark.createDataFrame([], "subscription_id bigint, keep_order int, newly_served bigint")
    turn = 1
    while not open_audiences.isEmpty():
        reach = open_audiences.select("group", F.explode("used").alias("subscription_id"), "users").groupBy("group", "subscription_id").agg(
            F.sum("users").alias("newly_served"))
        best = F.max_by(F.struct("subscription_id", "newly_served"), F.struct("newly_served", -F.col("subscription_id")))
        chosen = _written(reach.groupBy("group").agg(best.alias("best")).select("group", "best.*"), f"{folder}/chosen{turn}")
        kept = kept.unionByName(chosen.select("subscription_id", F.lit(turn).alias("keep_order"), "newly_served"))
        open_audiences = _written(
            open_audiences.join(chosen.select("group", "subscription_id"), "group")
            .where("not array_contains(used, subscription_id)").select("group", "used", "users"),
            f"{folder}/audiences{turn}")
        turn += 1
    none = F.lit(0).cast("bigint")
    return members.join(active_users, "subscription_id", "left").join(kept, "subscription_id", "left").select(
        "subscription_id", "team_id", "category", "tool_name", "monthly_cost", F.coalesce("active_users", none).alias("active_users"),
        "keep_order", F.coalesce("newly_served", none).alias("newly_served"))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
