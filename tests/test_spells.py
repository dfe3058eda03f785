"""Spells of use: against a plain day-by-day version, and few rows for seats in daily use."""

import datetime as dt
import random

from pyspark.sql import functions as F

from seatwise.operators import spells
from seatwise.schemas import SUBSCRIPTION_UPDATES, SUBSCRIPTIONS, USAGE_EVENTS

START = dt.date(2025, 1, 1)


def events_of(spark, used):
    """One event for each (user, day) of subscription 1; days count from START."""
    rows = [(i, 1, user, START + dt.timedelta(day), "LOGIN", dt.datetime(2026, 1, 1)) for i, (user, day) in enumerate(used)]
    return spark.createDataFrame(rows, USAGE_EVENTS)


def seats_of(spark, users):
    return spark.createDataFrame([(1, user) for user in users], "subscription_id long, user_id long")


def plain_spells(used, users, days):
    out = []
    for user in users:
        first = last = None
        for day in sorted({d for u, d in used if u == user}):
            if last is not None and day > last + days + 1:
                out.append((user, first, last))
                first = None
            first, last = day if first is None else first, day
        if last is not None:
            out.append((user, first, last))
    return sorted(out)


def test_spells_equal_a_plain_version(spark):
    pick = random.Random(7)
    days, users = 6, range(1, 31)
    used = [(user, pick.randrange(200)) for user in range(1, 33) for _ in range(user)]
    used += [(1, 300), (1, 307), (1, 315)]  # a pause of days + 1, then one of days + 2
    found = spells.usage_spells(seats_of(spark, users), events_of(spark, used + used[::3]), START + dt.timedelta(400), days).collect()
    assert sorted((r.user_id, (r.first_day - START).days, (r.last_day - START).days) for r in found) == plain_spells(used, users, days)


def most_rows_shuffled(df):
    """The most rows that one shuffle of the plan moves."""
    df.collect()
    found, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            todo.append(node.plan())
        elif name == "Exchange":
            found.append(node.metrics().apply("shuffleRecordsWritten").value())
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return max(found)


def test_daily_use_is_a_few_rows_a_year(spark):
    daily = [(user, day) for user in range(1, 6) for day in range(360)]
    seats, events = seats_of(spark, range(1, 6)), events_of(spark, daily).coalesce(1)
    as_of = START + dt.timedelta(400)
    for report in (spells.usage_spells, spells.idle_alarms):
        assert most_rows_shuffled(report(seats, events, as_of)) <= 5 * 8, report.__name__


def test_unchanged_days_of_idle_seats_are_one_row(spark):
    seats, events = seats_of(spark, [1, 2, 3]), events_of(spark, [(1, 0), (2, 10)])
    periods = spells.idle_seat_periods(seats, events, START, START + dt.timedelta(364), days=60).orderBy("begin").collect()
    assert [((r.begin - START).days, (r.end - START).days, r.idle_seats) for r in periods] == [
        (0, 9, 2), (10, 60, 1), (61, 70, 2), (71, 364, 3)]


def test_waste_is_rounded_day_by_day(spark):
    subscriptions = spark.createDataFrame([(1, 1, 1, None, 10, 7, START, "ACTIVE")], "subscription_id long, team_id long, "
        "tool_id long, plan_name string, monthly_cost int, seats_purchased int, start_date date, status string").withColumn(
        "monthly_cost", F.col("monthly_cost").cast(SUBSCRIPTIONS["monthly_cost"].dataType))
    updates = spark.createDataFrame([], SUBSCRIPTION_UPDATES)
    got = spells.accrued_waste(
        subscriptions, updates, seats_of(spark, [1]), events_of(spark, []), START, START + dt.timedelta(40), 60).orderBy("month").collect()
    # 10.00 / 7 seats / 31 or 28 days is 4.6 or 5.1 cents a day, each rounded to 5.
    assert [(r.idle_seat_days, str(r.accrued_waste)) for r in got] == [(31, "1.55"), (10, "0.50")]


def test_survival_of_daily_use_is_a_few_rows_a_year(spark):
    daily = [(user, day) for user in range(1, 6) for day in range(360)]
    subscriptions = spark.createDataFrame([(1, 9)], "subscription_id long, tool_id long")
    survival = spells.seat_survival_by_tool(
        subscriptions, subscriptions.select("tool_id"), seats_of(spark, range(1, 6)), events_of(spark, daily).coalesce(1),
        START + dt.timedelta(500))
    assert most_rows_shuffled(survival) <= 5 * 8
    assert [tuple(r) for r in survival.collect()] == [(9, 420, 5, 5, 0.0)]
