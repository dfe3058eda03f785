"""Accounts merged by e-mail address, costs charged to teams, overlaps across teams, usage per day."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seatwise.operators import overlaps, people, reports, usage
from seatwise.schemas import SCHEMAS
from tests import edge

D = Decimal
TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def t(spark):
    return edge.tables(spark)


def with_rows(spark, df, name, rows):
    return df.unionByName(spark.createDataFrame(rows, SCHEMAS[name]))


def test_merging_moves_seats_and_usage_to_the_first_account(spark, t):
    # A made-up second account of user 4, who holds an idle seat on subscription 1.
    users = with_rows(spark, t["users"], "users", [(9, 2, "User 4", "USÉR4@example.com", TS)])
    events = with_rows(spark, t["usage_events"], "usage_events", [(90, 1, 9, edge.AS_OF, "LOGIN", TS), (91, 1, None, edge.AS_OF, "LOGIN", TS)])
    repeated = people.repeated_accounts(users)
    assert [tuple(r) for r in repeated.collect()] == [(9, 4)]
    merged = people.without_repeated_accounts(users, repeated)
    assert sorted(merged.collect()) == sorted(t["users"].collect())
    assert people.repeated_accounts(merged).isEmpty()
    moved = people.repointed(events, repeated)
    assert moved.columns == events.columns and moved.count() == events.count()
    assert moved.where("user_id is null").count() == 1
    last = {(r[0], r[1]): r[2] for r in usage.seat_last_used(t["subscription_seats"], moved).collect()}
    assert last[(1, 4)] == edge.AS_OF


def test_costs_are_charged_to_the_cent(spark, t):
    # Subscription 3 (100.01, team 1) has users 1 to 3; users 5 and 6 (team 2) and one unknown user join.
    seats = with_rows(spark, t["subscription_seats"], "subscription_seats",
                      [(20 + i, 3, user, dt.date(2024, 1, 2)) for i, user in enumerate([5, 6, 99, 99])])
    credit = t["subscriptions"].withColumn("monthly_cost", F.when(F.col("subscription_id") == 7, F.lit(D("-0.05"))).otherwise(F.col("monthly_cost")).cast("decimal(10,2)"))
    seats = with_rows(spark, seats, "subscription_seats", [(30, 7, 1, dt.date(2024, 1, 2))])
    rows = {(r[0], r[1]): (r[2], r[3]) for r in reports.team_chargeback(credit, seats, t["users"]).collect()}
    assert rows[(3, 1)] == (4, D("66.67")) and rows[(3, 2)] == (2, D("33.34"))  # cut parts 4/6 and 2/6 of a cent
    assert rows[(7, 2)] == (2, D("-0.03")) and rows[(7, 1)] == (1, D("-0.02"))
    assert rows[(5, 1)] == (0, D("80.00"))
    assert sum(cost for _, cost in rows.values()) == D("789.96")


def test_overlaps_across_teams_need_a_shared_person(spark, t):
    # User 5 (team 2) also sits on team 1's ChatB and ChatC; team 2 pays for a chat tool of its own.
    subs = with_rows(spark, t["subscriptions"], "subscriptions", [(8, 2, 1, None, D("10.00"), 1, dt.date(2024, 1, 1), " active\t")])
    seats = with_rows(spark, t["subscription_seats"], "subscription_seats",
                      [(20 + i, sub, user, dt.date(2024, 1, 2)) for i, (sub, user) in enumerate([(8, 5), (8, 5), (1, 5), (3, 5), (8, 1)])])
    rows = [tuple(r) for r in overlaps.cross_team_overlaps(subs, t["tools"], seats).collect()]
    assert rows == [
        (1, 8, "chat", "ChatB", "ChatA", 2, D("410.00")),
        (3, 8, "chat", "ChatC", "ChatA", 2, D("110.01")),
        (2, 8, "chat", "ChatA", "ChatA", 1, D("110.00")),
    ]


def test_daily_summary_stands_in_for_the_log(spark, t):
    late = [(50, 1, 3, edge.AS_OF, "LOGIN", TS + dt.timedelta(days=400)), (51, 1, 3, edge.AS_OF, "LOGIN", TS + dt.timedelta(days=300))]
    events = with_rows(spark, t["usage_events"], "usage_events", [*late, late[0]])
    summary = usage.daily_usage_summary(events)
    row = summary.where(F.col("event_date") == F.lit(edge.AS_OF)).where("subscription_id = 1 and user_id = 3").first()
    assert row.n_events == 2 and row.first_received_at == late[1][5].replace(tzinfo=None)
    stand_in = summary.withColumnRenamed("first_received_at", "received_at")
    for report in (usage.seat_last_used, lambda s, e: usage.late_usage_corrections(s, e, edge.AS_OF, edge.DAYS)):
        assert sorted(report(t["subscription_seats"], stand_in).collect()) == sorted(report(t["subscription_seats"], events).collect())
