"""Hand-computed values of the reports that other tests only compare with SQL."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seatwise.operators import overlaps, reports, usage
from seatwise.schemas import SCHEMAS
from tests import edge

D = Decimal


@pytest.fixture(scope="module")
def t(spark):
    return edge.tables(spark)


def audit(t):
    return t["subscriptions"], t["tools"], t["subscription_seats"], t["usage_events"], edge.AS_OF, edge.DAYS


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_waste_by_team_category_and_tool(t):
    subs, tools, seats, events, *when = audit(t)
    assert rows(reports.wasted_spend_by_team(reports.idle_subscriptions(*audit(t)))) == [(1, 4, 7, D("333.34")), (2, 1, 1, D("0.00"))]
    idle = reports.idle_report_with_tool(usage.seat_idle_counts(seats, events, *when), subs, tools)
    assert rows(reports.wasted_spend_by_category(idle, tools)) == [("chat", 4, 7, D("283.34")), ("design", 1, 1, D("50.00"))]
    assert rows(reports.wasted_spend_by_tool(idle, tools)) == [
        (2, "ChatB", "V2", 1, 2, D("200.00")), (3, "ChatC", None, 1, 3, D("50.01")),
        (4, "DrawA", "V3", 1, 1, D("50.00")), (1, "ChatA", "V1", 2, 2, D("33.33")),
    ]


def test_spend_by_team_and_status(t):
    assert sorted(rows(reports.spend_by_team(t["subscriptions"]))) == [(1, 5, D("730.01"), D("0.00")), (2, 2, D("90.00"), D("60.00"))]
    assert sorted(rows(reports.spend_by_status(t["subscriptions"]))) == [
        ("ACTIVE", 5, D("710.01")), ("CANCELLED", 1, D("50.00")), ("UNDER_REVIEW", 1, D("60.00"))]


def test_overlaps(t):
    assert [(r[0], r[1], r[2], list(r[3]), r[4]) for r in rows(overlaps.overlap_groups(t["subscriptions"], t["tools"]))] == [
        (1, "chat", 3, ["ChatA", "ChatB", "ChatC"], D("600.01"))]
    idle = reports.idle_subscriptions(*audit(t))
    assert rows(overlaps.overlapping_idle_subscriptions(t["subscriptions"], t["tools"], idle)) == [
        (1, 1, "ChatB", "chat", 2, D("200.00")), (3, 1, "ChatC", "chat", 3, D("50.01")), (2, 1, "ChatA", "chat", 1, D("33.33"))]
    assert overlaps.duplicate_tool_subscriptions(t["subscriptions"], t["tools"]).isEmpty()
    same_tool = t["subscriptions"].withColumn("tool_id", F.when(F.col("tool_id") == 3, 2).otherwise(F.col("tool_id")))
    assert [(r[0], r[1], r[2], r[3], list(r[4]), r[5]) for r in rows(overlaps.duplicate_tool_subscriptions(same_tool, t["tools"]))] == [
        (1, 2, "ChatB", 2, [1, 3], D("500.01"))]


def test_category_spellings(spark):
    tools = spark.createDataFrame([(1, "A", None, "video"), (2, "B", None, "Vidéo"), (3, "C", None, "video"), (4, "D", None, "video ")], SCHEMAS["tools"])
    assert [(r[0], list(r[1]), r[2]) for r in rows(overlaps.category_spellings(tools))] == [("Vidéo", ["Vidéo", "video"], 3)]


def test_seats_against_purchases(t):
    assert [r[0] for r in rows(reports.seatless_subscriptions(t["subscriptions"], t["subscription_seats"]))] == [5]
    gaps = reports.seat_assignment_gaps(t["subscriptions"], t["subscription_seats"]).select("subscription_id", "assigned_seats", "seat_gap")
    assert sorted(rows(gaps)) == [(3, 3, 3), (5, 0, 2), (6, 1, -1)]
    plan = reports.seat_reclaim_plan(*audit(t)).select("subscription_id", "seats_in_use", "reclaimable_seats", "monthly_saving")
    assert rows(plan) == [(1, 2, 2, D("200.00")), (3, 0, 6, D("100.01")), (5, 0, 2, D("80.00")), (2, 2, 1, D("33.33"))]


def test_people_and_their_seats(spark, t):
    seats = t["subscription_seats"].unionByName(spark.createDataFrame([(15, 7, 1, edge.AS_OF), (16, 7, 99, edge.AS_OF)], SCHEMAS["subscription_seats"]))
    assert rows(reports.cross_team_seats(seats, t["subscriptions"], t["users"])) == [(7, 1, 2, 1)]
    assert rows(usage.unseated_usage(t["usage_events"], t["subscription_seats"])) == [(5, 1, 1, edge._day(1), edge._day(1))]
    details = reports.idle_seat_details(t["subscriptions"], t["tools"], t["users"], t["subscription_seats"], t["usage_events"], edge.AS_OF, edge.DAYS)
    assert sorted((r.subscription_id, r.user_id) for r in details.collect()) == [(1, 3), (1, 4), (2, 3), (3, 1), (3, 2), (3, 3), (4, 1), (6, 5)]
    # User 3 used subscriptions 1 and 2 too long ago, user 4 holds one unused seat.
    dormant = reports.dormant_users(t["users"], t["subscriptions"], t["subscription_seats"], t["usage_events"], edge.AS_OF, edge.DAYS)
    assert {r.user_id: r.seats for r in dormant.collect()} == {3: 3, 4: 1}


def test_late_usage(spark, t):
    noon = dt.datetime(2024, 7, 3, 12, tzinfo=dt.timezone.utc)
    events = t["usage_events"].unionByName(spark.createDataFrame([(90, 1, 4, dt.date(2024, 6, 28), "LOGIN", noon)], SCHEMAS["usage_events"]))
    late = usage.late_usage_corrections(t["subscription_seats"], events, edge.AS_OF, edge.DAYS)
    # The event of subscription 2 and user 2 lies after the audit day, so it too arrives late.
    assert sorted(rows(late)) == [(1, 4, None, dt.date(2024, 6, 28), True, False), (2, 2, None, edge._day(-3), True, False)]
    assert rows(usage.delivery_lag_profile(events)) == [(0, 11, 11 / 12), (5, 1, 1.0)]
