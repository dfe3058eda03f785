"""Spend and waste reports built on the seat usage operators.

Waste of a subscription is monthly_cost * idle seats / purchased seats,
computed exactly and rounded to cents (halves away from zero); it is 0.00
when no seat was purchased, can exceed the cost when more seats are assigned
than purchased, and is negative for a credit.  Reports that join the tool
catalogue leave out subscriptions whose tool row is missing.  The catalogue
is a fixed, small table, so Spark's size-checked broadcast picks it up; the
other joins are one row per subscription on each side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.columns import (
    ACTIVE,
    CANCELLED,
    DEFAULT_AS_OF,
    DEFAULT_DAYS,
    UNDER_REVIEW,
    as_date,
    has_status,
    money_total,
    normalized_status,
    prorated_amount,
)
from seatwise.operators.usage import idle_seats, seat_idle_counts, seat_pairs
from seatwise.schemas import MONEY_TOTAL

IDLE_REPORT_COLUMNS = [
    "subscription_id",
    "team_id",
    "tool_name",
    "monthly_cost",
    "seats_purchased",
    "idle_seat_count",
    "estimated_wasted_spend",
]


def idle_report(counts: DataFrame, subscriptions: DataFrame, tools: DataFrame) -> DataFrame:
    """Unordered idle report from per-subscription idle counts."""
    subs = subscriptions.select(
        "subscription_id", "team_id", "tool_id", "monthly_cost", "seats_purchased"
    )
    return (
        counts.where(F.col("idle_seats") > 0)
        .join(subs, "subscription_id")
        .join(tools.select("tool_id", "tool_name"), "tool_id")
        .select(
            "subscription_id",
            "team_id",
            "tool_name",
            "monthly_cost",
            "seats_purchased",
            F.col("idle_seats").alias("idle_seat_count"),
            prorated_amount("monthly_cost", "idle_seats", "seats_purchased").alias(
                "estimated_wasted_spend"
            ),
        )
    )


def by_waste(report: DataFrame) -> DataFrame:
    return report.orderBy(F.desc("estimated_wasted_spend"), F.asc("subscription_id"))


def idle_subscriptions(
    subscriptions: DataFrame,
    tools: DataFrame,
    seats: DataFrame,
    events: DataFrame,
    as_of=DEFAULT_AS_OF,
    days: int = DEFAULT_DAYS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Subscriptions of any status with idle seats and the monthly spend they waste.

    Largest waste first, ties by subscription_id.
    """
    if counts is None:
        counts = seat_idle_counts(seats, events, as_of, days)
    return by_waste(idle_report(counts, subscriptions, tools))


def active_idle_subscriptions(
    subscriptions: DataFrame,
    tools: DataFrame,
    seats: DataFrame,
    events: DataFrame,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Active subscriptions with the number of distinct users idle for 60 days.

    The window is fixed at 60 days; rows are not ordered.
    """
    counts = seat_idle_counts(seats, events, as_of, 60)
    active = subscriptions.where(has_status(ACTIVE))
    return (
        counts.where(F.col("idle_seats") > 0)
        .join(active.select("subscription_id", "team_id", "tool_id", "monthly_cost", "seats_purchased"), "subscription_id")
        .join(tools.select("tool_id", "tool_name"), "tool_id")
        .select(
            "subscription_id",
            "team_id",
            "tool_name",
            "monthly_cost",
            "seats_purchased",
            F.col("idle_seats").alias("seats_with_no_recent_use"),
        )
    )


def total_wasted_spend(idle: DataFrame) -> DataFrame:
    """One row: the sum of the already rounded waste of an idle report, 0.00 if empty."""
    return idle.groupBy().agg(
        money_total(F.sum("estimated_wasted_spend")).alias("total_wasted_spend")
    )


def spend_summary(subscriptions: DataFrame) -> DataFrame:
    """One row: total monthly spend of every subscription and the part under review."""
    return subscriptions.groupBy().agg(
        money_total(F.sum("monthly_cost")).alias("total_monthly_spend"),
        money_total(
            F.sum(F.when(has_status(UNDER_REVIEW), F.col("monthly_cost")))
        ).alias("flagged_monthly_spend"),
    )


def spend_by_team(subscriptions: DataFrame) -> DataFrame:
    """Per team_id of subscriptions: count, total spend, spend under review."""
    return subscriptions.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        money_total(F.sum("monthly_cost")).alias("total_monthly_spend"),
        money_total(
            F.sum(F.when(has_status(UNDER_REVIEW), F.col("monthly_cost")))
        ).alias("flagged_monthly_spend"),
    )


def spend_by_status(subscriptions: DataFrame) -> DataFrame:
    """Per normalised status (trimmed, upper case): count and total spend."""
    return subscriptions.groupBy(normalized_status().alias("status")).agg(
        F.count(F.lit(1)).alias("subscriptions"),
        money_total(F.sum("monthly_cost")).alias("total_monthly_spend"),
    )


def flagged_subscriptions(subscriptions: DataFrame, tools: DataFrame) -> DataFrame:
    """Subscriptions under review with a tool row, dearest first.

    Same columns as the idle report; the idle count and waste are always 0.
    """
    return (
        subscriptions.where(has_status(UNDER_REVIEW))
        .join(tools.select("tool_id", "tool_name"), "tool_id")
        .select(
            "subscription_id",
            "team_id",
            "tool_name",
            "monthly_cost",
            "seats_purchased",
            F.lit(0).cast("bigint").alias("idle_seat_count"),
            F.lit(0).cast(MONEY_TOTAL).alias("estimated_wasted_spend"),
        )
        .orderBy(F.desc("monthly_cost"), F.asc("subscription_id"))
    )


def wasted_spend_by_team(idle: DataFrame) -> DataFrame:
    """Idle report grouped by paying team, largest waste first."""
    return (
        idle.groupBy("team_id")
        .agg(
            F.count(F.lit(1)).alias("subscriptions"),
            F.sum("idle_seat_count").alias("idle_seats"),
            money_total(F.sum("estimated_wasted_spend")).alias("wasted_spend"),
        )
        .orderBy(F.desc("wasted_spend"), F.asc("team_id"))
    )


def wasted_spend_by_tool(idle_with_tool: DataFrame, tools: DataFrame) -> DataFrame:
    """Idle report grouped by catalogue tool, largest waste first.

    `idle_with_tool` is an idle report that still carries tool_id.
    """
    grouped = idle_with_tool.groupBy("tool_id").agg(
        F.count_distinct("team_id").alias("teams"),
        F.sum("idle_seat_count").alias("idle_seats"),
        money_total(F.sum("estimated_wasted_spend")).alias("wasted_spend"),
    )
    return (
        grouped.join(tools.select("tool_id", "tool_name", "vendor"), "tool_id")
        .select("tool_id", "tool_name", "vendor", "teams", "idle_seats", "wasted_spend")
        .orderBy(F.desc("wasted_spend"), F.asc("tool_id"))
    )


def idle_report_with_tool(counts: DataFrame, subscriptions: DataFrame, tools: DataFrame) -> DataFrame:
    """Idle report rows that keep tool_id and the tool's category."""
    subs = subscriptions.select(
        "subscription_id", "team_id", "tool_id", "monthly_cost", "seats_purchased"
    )
    return (
        counts.where(F.col("idle_seats") > 0)
        .join(subs, "subscription_id")
        .join(tools.select("tool_id", "tool_name", "category"), "tool_id")
        .select(
            "subscription_id",
            "team_id",
            "tool_id",
            "tool_name",
            "category",
            F.col("idle_seats").alias("idle_seat_count"),
            prorated_amount("monthly_cost", "idle_seats", "seats_purchased").alias(
                "estimated_wasted_spend"
            ),
        )
    )


def wasted_spend_by_category(idle_with_tool: DataFrame, tools: DataFrame) -> DataFrame:
    """Idle report grouped by tool category (case and accents ignored), largest first.

    Each group is named by its smallest spelling in the whole catalogue.
    """
    from seatwise.functions.columns import category_key

    names = tools.groupBy(category_key("category").alias("_key")).agg(
        F.min("category").alias("category")
    )
    grouped = idle_with_tool.groupBy(category_key("category").alias("_key")).agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.sum("idle_seat_count").alias("idle_seats"),
        money_total(F.sum("estimated_wasted_spend")).alias("wasted_spend"),
    )
    return (
        grouped.join(names, "_key")
        .select("category", "subscriptions", "idle_seats", "wasted_spend")
        .orderBy(F.desc("wasted_spend"), F.asc("category"))
    )


def idle_seat_details(
    subscriptions: DataFrame,
    tools: DataFrame,
    users: DataFrame,
    seats: DataFrame,
    events: DataFrame,
    as_of=DEFAULT_AS_OF,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Every idle seat of an existing subscription, with its holder, for reclaiming."""
    day = F.lit(as_date(as_of))
    idle = idle_seats(seats, events, as_of, days)
    return (
        idle.join(subscriptions.select("subscription_id", "team_id", "tool_id"), "subscription_id")
        .join(tools.select("tool_id", "tool_name"), "tool_id", "left")
        .join(users.select("user_id", "full_name", "email"), "user_id", "left")
        .select(
            "subscription_id",
            "user_id",
            "team_id",
            "tool_name",
            "full_name",
            "email",
            "last_used_date",
            F.datediff(day, F.col("last_used_date")).alias("days_since_use"),
        )
    )


def seatless_subscriptions(subscriptions: DataFrame, seats: DataFrame) -> DataFrame:
    """Subscriptions of any status without a single seat row."""
    return subscriptions.join(
        seats.select("subscription_id").distinct(), "subscription_id", "left_anti"
    ).select(
        "subscription_id", "team_id", "tool_id", "monthly_cost", "seats_purchased", "status"
    )


def seat_assignment_gaps(subscriptions: DataFrame, seats: DataFrame) -> DataFrame:
    """Subscriptions whose distinct seat holders differ from the seats purchased."""
    assigned = seat_pairs(seats).groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("assigned_seats")
    )
    out = subscriptions.select("subscription_id", "team_id", "seats_purchased").join(
        assigned, "subscription_id", "left"
    ).withColumn("assigned_seats", F.coalesce(F.col("assigned_seats"), F.lit(0).cast("bigint")))
    return out.where(F.col("seats_purchased") != F.col("assigned_seats")).select(
        "subscription_id",
        "team_id",
        "seats_purchased",
        "assigned_seats",
        (F.col("seats_purchased").cast("bigint") - F.col("assigned_seats")).alias("seat_gap"),
    )


def cross_team_seats(seats: DataFrame, subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Seat pairs whose holder belongs to another team than the paying one.

    Pairs whose subscription or user is missing are left out.  The seat side
    may hold one very large subscription (a company-wide tool); adaptive
    execution splits that partition of the join.
    """
    return (
        seat_pairs(seats)
        .join(subscriptions.select("subscription_id", F.col("team_id").alias("paying_team_id")), "subscription_id")
        .join(users.select("user_id", F.col("team_id").alias("user_team_id")), "user_id")
        .where(~F.col("paying_team_id").eqNullSafe(F.col("user_team_id")))
        .select("subscription_id", "user_id", "paying_team_id", "user_team_id")
    )


def team_chargeback(subscriptions: DataFrame, seats: DataFrame, users: DataFrame) -> DataFrame:
    """Each subscription's monthly cost, charged to the teams whose people hold its seats.

    Shares are in proportion to holders and cut to whole cents; the cents left
    over go one each to the teams that lost most by the cut, ties to the lower
    team_id, so the shares add up to the cost.  A holder who is not in `users`
    counts for the paying team, which also pays for a subscription without seats.
    """
    # Holders are counted per team before anything is joined to a subscription.
    held = (
        seat_pairs(seats).join(users.select("user_id", F.col("team_id").alias("_team")), "user_id", "left")
        .groupBy("subscription_id", "_team").agg(F.count(F.lit(1)).alias("_n"))
    )
    charged = (
        subscriptions.select("subscription_id", "team_id", (F.col("monthly_cost") * 100).cast("bigint").alias("_cents"))
        .join(held, "subscription_id", "left")
        .groupBy("subscription_id", F.coalesce("_team", "team_id").alias("team_id"), "_cents")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("seats"))
    )
    # A subscription has at most one row per team here.
    whole = Window.partitionBy("subscription_id")
    shares = (
        charged.withColumn("_all", F.greatest(F.sum("seats").over(whole), F.lit(1)))
        .withColumn("_weight", F.when(F.sum("seats").over(whole) == 0, 1).otherwise(F.col("seats")))
        .withColumn("_share", F.expr("_cents * _weight div _all"))
        .withColumn("_cut", F.abs(F.col("_cents") * F.col("_weight") % F.col("_all")))
        .withColumn("_left", F.col("_cents") - F.sum("_share").over(whole))
        .withColumn("_rank", F.row_number().over(whole.orderBy(F.desc("_cut"), "team_id")))
    )
    extra = F.when(F.col("_rank") <= F.abs("_left"), F.signum("_left").cast("bigint")).otherwise(0)
    cost = ((F.col("_share") + extra).cast("decimal(18,0)") / 100).cast(MONEY_TOTAL)
    return shares.select("subscription_id", "team_id", "seats", cost.alias("charged_cost"))


def renewals_due(
    subscriptions: DataFrame,
    renewals: DataFrame,
    tools: DataFrame,
    idle: DataFrame,
    as_of=DEFAULT_AS_OF,
    within_days: int = 30,
) -> DataFrame:
    """Subscriptions that renew within `within_days` after `as_of`, with their idle waste.

    The recorded renewal date counts.  Where it has passed, or none is recorded,
    the next one is estimated: terms are taken as yearly from the recorded date,
    or else from start_date (`estimated` is true).  Cancelled subscriptions do
    not renew.  Rows carry the idle seat count and waste of the idle report, 0
    when it has none, so owners can resize or cancel before the renewal; soonest
    first, then largest waste.
    """
    day = as_date(as_of)
    recorded = F.col("_recorded") >= F.lit(day)
    since = F.coalesce("_recorded", "start_date")
    years = F.greatest(F.floor(F.months_between(F.lit(day), since) / 12), F.lit(0)).cast("int")
    candidate = F.add_months(since, years * 12)
    following = F.when((years >= 1) & (candidate >= F.lit(day)), candidate).otherwise(F.add_months(since, (years + 1) * 12))
    due = (
        subscriptions.where(normalized_status() != F.lit(CANCELLED))
        .join(renewals.select("subscription_id", F.col("renewal_date").alias("_recorded")), "subscription_id", "left")
        .withColumn("estimated", ~F.coalesce(recorded, F.lit(False)))
        .withColumn("renewal_date", F.when(recorded, F.col("_recorded")).otherwise(following))
        .where(F.col("renewal_date") <= F.lit(day + dt.timedelta(days=int(within_days))))
        .join(tools.select("tool_id", "tool_name"), "tool_id", "left")
        .join(idle.select("subscription_id", "idle_seat_count", "estimated_wasted_spend"), "subscription_id", "left")
    )
    return due.select(
        "subscription_id",
        "team_id",
        "tool_name",
        "status",
        "monthly_cost",
        "seats_purchased",
        "start_date",
        "renewal_date",
        "estimated",
        F.datediff(F.col("renewal_date"), F.lit(day)).alias("days_until_renewal"),
        F.coalesce("idle_seat_count", F.lit(0).cast("bigint")).alias("idle_seat_count"),
        money_total("estimated_wasted_spend").alias("estimated_wasted_spend"),
    ).orderBy("renewal_date", F.desc("estimated_wasted_spend"), "subscription_id")


def dormant_users(
    users: DataFrame,
    subscriptions: DataFrame,
    seats: DataFrame,
    events: DataFrame,
    as_of=DEFAULT_AS_OF,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """People holding seats none of which is in use: candidates for offboarding.

    One row per user_id of the seat table whose every seat is idle at the
    cutoff: team_id, full_name and email from users (null when the user is
    missing), seats held, last_used_date over all their seats, and
    idle_monthly_cost, the sum over their seats of one seat's share of the
    subscription's cost (cost / seats purchased, rounded to cents, 0 when none
    were purchased or the subscription is missing).  Dearest first.
    """
    from seatwise.functions.columns import cutoff_date
    from seatwise.operators.usage import seat_last_used

    cutoff = F.lit(cutoff_date(as_of, days))
    per_seat = seat_last_used(seats, events).join(
        subscriptions.select("subscription_id", "monthly_cost", "seats_purchased"), "subscription_id", "left"
    )
    share = F.coalesce(prorated_amount("monthly_cost", F.lit(1), "seats_purchased"), F.lit(0).cast(MONEY_TOTAL))
    per_user = per_seat.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("seats"),
        F.max("last_used_date").alias("last_used_date"),
        money_total(F.sum(share)).alias("idle_monthly_cost"),
        F.count_if(F.col("last_used_date") >= cutoff).alias("_used"),
    )
    return (
        per_user.where(F.col("_used") == 0)
        .join(users.select("user_id", "team_id", "full_name", "email"), "user_id", "left")
        .select("user_id", "team_id", "full_name", "email", "seats", "last_used_date", "idle_monthly_cost")
        .orderBy(F.desc("idle_monthly_cost"), "user_id")
    )


def seat_reclaim_plan(
    subscriptions: DataFrame,
    tools: DataFrame,
    seats: DataFrame,
    events: DataFrame,
    as_of=DEFAULT_AS_OF,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Seats to drop from each paying subscription, and the monthly saving.

    For every subscription that is not cancelled: seats_in_use are its seat
    pairs used since the cutoff; reclaimable_seats are the purchased seats
    beyond those (unassigned paid seats and idle ones alike); monthly_saving
    is the cost of those seats at the purchased price per seat, rounded to
    cents.  Subscriptions without seats count all purchased seats.  Only rows
    with something to reclaim; largest saving first.
    """
    from seatwise.functions.columns import CANCELLED

    counts = seat_idle_counts(seats, events, as_of, days)
    plan = (
        subscriptions.where(normalized_status() != F.lit(CANCELLED))
        .select("subscription_id", "team_id", "tool_id", "status", "monthly_cost", "seats_purchased")
        .join(counts, "subscription_id", "left")
        .join(tools.select("tool_id", "tool_name"), "tool_id", "left")
        .withColumn("assigned_seats", F.coalesce("total_seats", F.lit(0).cast("bigint")))
        .withColumn("seats_in_use", F.col("assigned_seats") - F.coalesce("idle_seats", F.lit(0).cast("bigint")))
        .withColumn("reclaimable_seats", F.col("seats_purchased").cast("bigint") - F.col("seats_in_use"))
        .where(F.col("reclaimable_seats") > 0)
    )
    return plan.select(
        "subscription_id",
        "team_id",
        "tool_name",
        "status",
        "seats_purchased",
        "assigned_seats",
        "seats_in_use",
        "reclaimable_seats",
        "monthly_cost",
        prorated_amount("monthly_cost", "reclaimable_seats", "seats_purchased").alias("monthly_saving"),
    ).orderBy(F.desc("monthly_saving"), "subscription_id")
