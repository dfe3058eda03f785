"""Teams paying for several tools of one category.

Categories are matched with case and accents ignored (white space counts) and
shown in a stored spelling.  The pair report is a self-join on
(team_id, category key); its size is n(n-1)/2 per team and category, where n is
bounded by the tools a team subscribes to in one category of the fixed
catalogue, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.columns import ACTIVE, category_key, has_status, money_total
from seatwise.operators.usage import seat_pairs


def active_with_category(subscriptions: DataFrame, tools: DataFrame) -> DataFrame:
    """Active subscriptions that have a tool row, with its name, category and key."""
    return (
        subscriptions.where(has_status(ACTIVE))
        .select("subscription_id", "team_id", "tool_id", "monthly_cost")
        .join(tools.select("tool_id", "tool_name", "category"), "tool_id")
        .withColumn("category_key", category_key("category"))
    )


def category_overlaps(subscriptions: DataFrame, tools: DataFrame) -> DataFrame:
    """Each unordered pair of active subscriptions of one team in one category.

    tool_a belongs to the lower subscription_id; category is a's stored
    spelling.  Dearest pair first, then team_id, tool_a, tool_b.
    """
    s = active_with_category(subscriptions, tools)
    a = s.alias("a")
    b = s.alias("b")
    pairs = a.join(
        b,
        (F.col("a.team_id") == F.col("b.team_id"))
        & (F.col("a.category_key") == F.col("b.category_key"))
        & (F.col("a.subscription_id") < F.col("b.subscription_id")),
    )
    return pairs.select(
        F.col("a.team_id").alias("team_id"),
        F.col("a.category").alias("category"),
        F.col("a.tool_name").alias("tool_a"),
        F.col("b.tool_name").alias("tool_b"),
        money_total(F.col("a.monthly_cost") + F.col("b.monthly_cost")).alias(
            "combined_monthly_cost"
        ),
    ).orderBy(F.desc("combined_monthly_cost"), "team_id", "tool_a", "tool_b")


def cross_team_overlaps(subscriptions: DataFrame, tools: DataFrame, seats: DataFrame) -> DataFrame:
    """Active subscriptions of different teams that seat the same people on two tools of one category.

    Subscriptions meet through the people they share, so no pair is formed that
    is not reported, and pairs are counted before names and costs are added.
    subscription_a is the lower id; category is its tool's stored spelling.
    Most shared people first.
    """
    s = active_with_category(subscriptions, tools)
    held = s.select("subscription_id", "team_id", "category_key").join(seat_pairs(seats), "subscription_id")
    a, b = held.alias("a"), held.alias("b")
    shared = (
        a.join(
            b,
            (F.col("a.user_id") == F.col("b.user_id"))
            & (F.col("a.category_key") == F.col("b.category_key"))
            & (F.col("a.subscription_id") < F.col("b.subscription_id"))
            & (F.col("a.team_id") != F.col("b.team_id")),
        )
        .groupBy(F.col("a.subscription_id").alias("subscription_a"), F.col("b.subscription_id").alias("subscription_b"))
        .agg(F.count(F.lit(1)).alias("shared_users"))
    )
    first = s.select(
        F.col("subscription_id").alias("subscription_a"), "category",
        F.col("tool_name").alias("tool_a"), F.col("monthly_cost").alias("_cost_a"),
    )
    second = s.select(
        F.col("subscription_id").alias("subscription_b"),
        F.col("tool_name").alias("tool_b"), F.col("monthly_cost").alias("_cost_b"),
    )
    return shared.join(first, "subscription_a").join(second, "subscription_b").select(
        "subscription_a", "subscription_b", "category", "tool_a", "tool_b", "shared_users",
        money_total(F.col("_cost_a") + F.col("_cost_b")).alias("combined_monthly_cost"),
    ).orderBy(F.desc("shared_users"), "subscription_a", "subscription_b")


def overlap_members(subscriptions: DataFrame, tools: DataFrame) -> DataFrame:
    """Active subscriptions in a (team, category) group of two or more, with the group's name.

    Grouping is an aggregation, so the group size is computed without pairing.
    """
    s = active_with_category(subscriptions, tools)
    groups = s.groupBy("team_id", "category_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min("category").alias("group_category")
    ).where(F.col("_n") >= 2)
    return s.join(groups, ["team_id", "category_key"]).drop("_n")


def overlap_groups(subscriptions: DataFrame, tools: DataFrame) -> DataFrame:
    """Per team and category with two or more active subscriptions: the set and its cost."""
    s = active_with_category(subscriptions, tools)
    return (
        s.groupBy("team_id", "category_key")
        .agg(
            F.min("category").alias("category"),
            F.count(F.lit(1)).alias("subscriptions"),
            F.array_sort(F.collect_list("tool_name")).alias("tool_names"),
            money_total(F.sum("monthly_cost")).alias("total_monthly_cost"),
        )
        .where(F.col("subscriptions") >= 2)
        .select("team_id", "category", "subscriptions", "tool_names", "total_monthly_cost")
    )


def overlapping_idle_subscriptions(
    subscriptions: DataFrame, tools: DataFrame, idle: DataFrame
) -> DataFrame:
    """Overlapping subscriptions that also have idle seats, largest waste first."""
    members = overlap_members(subscriptions, tools).select(
        "subscription_id", F.col("group_category").alias("category")
    )
    return (
        idle.select("subscription_id", "team_id", "tool_name", "idle_seat_count", "estimated_wasted_spend")
        .join(members, "subscription_id")
        .select(
            "subscription_id",
            "team_id",
            "tool_name",
            "category",
            "idle_seat_count",
            "estimated_wasted_spend",
        )
        .orderBy(F.desc("estimated_wasted_spend"), "subscription_id")
    )


def category_spellings(tools: DataFrame) -> DataFrame:
    """Categories entered under two or more spellings that differ only in case or accents."""
    return (
        tools.groupBy(category_key("category").alias("_key"))
        .agg(
            F.min("category").alias("category"),
            F.array_sort(F.collect_set("category")).alias("spellings"),
            F.count(F.lit(1)).alias("tools"),
        )
        .where(F.size("spellings") >= 2)
        .select("category", "spellings", "tools")
    )


def duplicate_tool_subscriptions(subscriptions: DataFrame, tools: DataFrame) -> DataFrame:
    """Teams paying for the same catalogue tool under two or more active subscriptions.

    One row per (team_id, tool_id): tool_name (null when the tool row is
    missing), the number of subscriptions, their ids in ascending order and
    their total monthly cost.  Dearest first.
    """
    groups = (
        subscriptions.where(has_status(ACTIVE))
        .groupBy("team_id", "tool_id")
        .agg(
            F.count(F.lit(1)).alias("subscriptions"),
            F.array_sort(F.collect_list("subscription_id")).alias("subscription_ids"),
            money_total(F.sum("monthly_cost")).alias("total_monthly_cost"),
        )
        .where(F.col("subscriptions") >= 2)
    )
    return (
        groups.join(tools.select("tool_id", "tool_name"), "tool_id", "left")
        .select("team_id", "tool_id", "tool_name", "subscriptions", "subscription_ids", "total_monthly_cost")
        .orderBy(F.desc("total_monthly_cost"), "team_id", "tool_id")
    )
