"""Spells of use: the periods over which a seat never fell idle, and what follows from them.

A spell runs from one day of use to another with no pause long enough to turn the
seat idle in between.  Most seats have one or two a year, so reports that would
otherwise look at every seat on every day look at the edges of spells only.

Usage is reduced to its first and last day per seat and period of `days` + 1 days
before spells are formed: days of one period are always close enough to belong to
one spell, so a seat has a handful of rows a year, however often it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.columns import DEFAULT_AS_OF, DEFAULT_DAYS, as_date, money_total, prorated_amount
from seatwise.operators.changes import subscription_history
from seatwise.operators.usage import seat_pairs
from seatwise.schemas import SEAT_KEY

K = SEAT_KEY


def usage_spells(seats: DataFrame, events: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """(subscription_id, user_id, first_day, last_day): the spells of every seat up to `as_of`.

    A seat used on one day turns idle `days` + 1 days later, so a use on that day or
    before goes on with the spell and a later one begins another.
    """
    pause = int(days) + 1  # the longest from one day of use to the next within a spell
    used = events.where(F.col("user_id").isNotNull() & (F.col("event_date") <= F.lit(as_date(as_of))))
    periods = used.groupBy(*K, F.floor(F.unix_date("event_date") / pause).alias("period")).agg(
        F.min("event_date").alias("first_day"), F.max("event_date").alias("last_day"))
    in_order = Window.partitionBy(*K).orderBy("first_day")
    before, after = F.lag("last_day").over(in_order), F.lead("first_day").over(in_order)
    edges = periods.select(
        *K, "first_day", "last_day",
        F.coalesce(F.date_diff("first_day", before) > pause, F.lit(True)).alias("begins"),
        F.coalesce(F.date_diff(after, "last_day") > pause, F.lit(True)).alias("ends"),
    ).where("begins or ends")
    # The row after one that only begins a spell is the one that ends it.
    last_day = F.when(F.col("ends"), F.col("last_day")).otherwise(F.lead("last_day").over(in_order))
    spells = edges.select(*K, "first_day", last_day.alias("last_day"), "begins").where("begins").drop("begins")
    return spells.join(seat_pairs(seats), K, "left_semi")


def idle_alarms(seats: DataFrame, events: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """One row for each time a seat turned idle by `as_of`.

    last_used_date is its last use before, idle_since the day it turned idle and
    resumed_on the day it was used again, null if it was not.
    """
    following = Window.partitionBy(*K).orderBy("first_day")
    return (
        usage_spells(seats, events, as_of, days)
        .select(*K, F.col("last_day").alias("last_used_date"), F.date_add("last_day", int(days) + 1).alias("idle_since"),
                F.lead("first_day").over(following).alias("resumed_on"))
        .where(F.col("idle_since") <= F.lit(as_date(as_of)))
    )


def seat_survival_by_tool(
    subscriptions: DataFrame, tools: DataFrame, seats: DataFrame, events: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """How long seats of each tool stay in use before they first turn idle (Kaplan-Meier estimate).

    One row per tool and duration at which a seat turned idle: at_risk, the seats with
    at least this duration; ended, those that turned idle then; share_in_use, the share
    expected to last longer.  A seat still in its first spell counts as at risk up
    to `as_of`, but not as ended.
    """
    first = usage_spells(seats, events, as_of, days).groupBy(*K).agg(
        F.min("first_day").alias("start"), F.min_by("last_day", "first_day").alias("last_day"))
    idle_since, end = F.date_add("last_day", int(days) + 1), F.lit(as_date(as_of))
    durations = (
        first.withColumn("ended", idle_since <= end)
        .withColumn("duration_days", F.date_diff(F.least(idle_since, end), "start"))
        .groupBy("subscription_id", "duration_days")
        .agg(F.count("*").alias("seats"), F.count_if("ended").alias("ended"))
        .join(subscriptions.select("subscription_id", "tool_id"), "subscription_id")
        .join(tools.select("tool_id"), "tool_id")
        .groupBy("tool_id", "duration_days")
        .agg(F.sum("seats").alias("seats"), F.sum("ended").alias("ended"))
    )
    by_duration = Window.partitionBy("tool_id").orderBy("duration_days")  # at most one row a day
    at_risk = F.sum("seats").over(by_duration.rowsBetween(0, Window.unboundedFollowing))
    return (
        durations.withColumn("at_risk", at_risk)
        .where("ended > 0")
        .withColumn("share_in_use", F.product(1 - F.col("ended") / F.col("at_risk")).over(
            by_duration.rowsBetween(Window.unboundedPreceding, 0)))
        .select("tool_id", "duration_days", "at_risk", "ended", "share_in_use")
    )


def _utc_day(instant: str):
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(instant)) / 86400).cast("int"))


def price_periods(subscriptions: DataFrame, updates: DataFrame, first, last) -> DataFrame:
    """(subscription_id, begin, end, monthly_cost, seats_purchased): the days at whose end, in UTC, a price was in force."""
    history = subscription_history(subscriptions, updates)
    begin = F.greatest(F.lit(as_date(first)), _utc_day("valid_from"))  # ignores a null
    end = F.least(F.lit(as_date(last)), F.date_sub(_utc_day("valid_to"), 1))
    return history.select("subscription_id", begin.alias("begin"), end.alias("end"), "monthly_cost", "seats_purchased").where(
        "begin <= end")


def idle_seat_periods(seats: DataFrame, events: DataFrame, first, last, days: int = DEFAULT_DAYS) -> DataFrame:
    """(subscription_id, begin, end, idle_seats): periods that cover every day from `first` to `last`.

    A seat is in use from the first day of a spell until `days` days after its last.
    The number of idle seats only changes on such days, so a period runs from one of
    them to the next, and a subscription has no more periods than days.
    """
    first, last = as_date(first), as_date(last)
    edges = F.inline(F.array(
        F.struct(F.greatest("first_day", F.lit(first)).alias("begin"), F.lit(-1).alias("change")),
        F.struct(F.date_add("last_day", int(days) + 1).alias("begin"), F.lit(1).alias("change"))))
    changes = (
        usage_spells(seats, events, last, days)
        .where(F.date_add("last_day", int(days)) >= F.lit(first))
        .select("subscription_id", edges)
        .where(F.col("begin") <= F.lit(last))
        .unionByName(seat_pairs(seats).select("subscription_id", F.lit(first).alias("begin"), F.lit(1).alias("change")))
        .groupBy("subscription_id", "begin").agg(F.sum("change").alias("change"))
    )
    by_day = Window.partitionBy("subscription_id").orderBy("begin")
    return changes.select(
        "subscription_id", "begin",
        F.coalesce(F.date_sub(F.lead("begin").over(by_day), 1), F.lit(last)).alias("end"),
        F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("idle_seats"))


def accrued_waste(
    subscriptions: DataFrame, updates: DataFrame, seats: DataFrame, events: DataFrame,
    first="2025-09-01", last=DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Money wasted on idle seats per subscription and month, added up day by day.

    A day costs its share of the month's price as it was on that day, so a change of
    price or of the number of seats touches no earlier day.  Days on which the
    subscription did not exist yet count nothing.  Days of one month with the same
    price and idle seats cost the same, so each such run of days is one row.
    """
    idle = idle_seat_periods(seats, events, first, last, days).where("idle_seats > 0").alias("idle")
    prices = price_periods(subscriptions, updates, first, last).alias("price")
    begin, end = F.greatest("idle.begin", "price.begin"), F.least("idle.end", "price.end")
    months = F.sequence(F.trunc("begin", "month"), F.trunc("end", "month"), F.expr("interval 1 month"))
    runs = (
        idle.join(prices, "subscription_id")
        .select("subscription_id", "idle_seats", "monthly_cost", "seats_purchased", begin.alias("begin"), end.alias("end"))
        .where("begin <= end")
        .withColumn("month", F.explode(months))
        .withColumn("n_days", F.date_diff(F.least("end", F.last_day("month")), F.greatest("begin", "month")) + 1)
    )
    seat_days = F.col("seats_purchased").cast("bigint") * F.day(F.last_day("month"))
    return (
        runs.withColumn("waste", prorated_amount("monthly_cost", "idle_seats", seat_days) * F.col("n_days"))
        .groupBy("subscription_id", "month")
        .agg(F.sum(F.col("idle_seats") * F.col("n_days")).alias("idle_seat_days"), money_total(F.sum("waste")).alias("accrued_waste"))
    )
