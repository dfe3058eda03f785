"""Exact results of every report and state change on the hand-sized data set."""

from decimal import Decimal

import pytest

from seatwise.operators import overlaps, reports, transitions, usage
from tests import edge

D = Decimal


@pytest.fixture(scope="module")
def t(spark):
    return edge.tables(spark)


def idle(t):
    return reports.idle_subscriptions(
        t["subscriptions"], t["tools"], t["subscription_seats"], t["usage_events"], edge.AS_OF, edge.DAYS
    )


def flagged_snapshot(t):
    candidates = usage.review_candidates(t["subscription_seats"], t["usage_events"], edge.AS_OF, edge.DAYS)
    return transitions.flag_idle_subscriptions(t["subscriptions"], candidates)


def test_seat_last_used(t):
    rows = usage.seat_last_used(t["subscription_seats"], t["usage_events"]).collect()
    assert len(rows) == 14
    assert sum(r.last_used_date is None for r in rows) == 5
    # A future-dated event counts as use; an event of a seatless pair adds nothing.
    by_pair = {(r.subscription_id, r.user_id): r.last_used_date for r in rows}
    assert by_pair[(2, 2)] > edge.AS_OF
    assert (5, 1) not in by_pair


def test_seat_idle_counts(t):
    rows = usage.seat_idle_counts(t["subscription_seats"], t["usage_events"], edge.AS_OF, edge.DAYS).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 4, 2), (2, 3, 1), (3, 3, 3), (4, 1, 1), (6, 1, 1), (7, 2, 0)]


def test_idle_subscriptions_values_and_order(t):
    rows = [(r.subscription_id, r.idle_seat_count, r.estimated_wasted_spend) for r in idle(t).collect()]
    assert rows == [(1, 2, D("200.00")), (3, 3, D("50.01")), (4, 1, D("50.00")), (2, 1, D("33.33")), (6, 1, D("0.00"))]


def test_active_idle_subscriptions(t):
    rows = reports.active_idle_subscriptions(
        t["subscriptions"], t["tools"], t["subscription_seats"], t["usage_events"], edge.AS_OF
    ).collect()
    assert sorted((r.subscription_id, r.seats_with_no_recent_use) for r in rows) == [(1, 2), (2, 1), (3, 3)]


def test_total_wasted_spend(t):
    assert reports.total_wasted_spend(idle(t)).first()[0] == D("333.34")


def test_total_wasted_spend_of_nothing_is_zero(t):
    empty = idle(t).where("false")
    assert reports.total_wasted_spend(empty).first()[0] == D("0.00")


def test_category_overlaps_before_and_after_flagging(t):
    rows = [tuple(r) for r in overlaps.category_overlaps(t["subscriptions"], t["tools"]).collect()]
    assert rows == [
        (1, "chat", "ChatB", "ChatC", D("500.01")),
        (1, "chat", "ChatB", "ChatA", D("500.00")),
        (1, "chat", "ChatA", "ChatC", D("200.01")),
    ]
    assert overlaps.category_overlaps(flagged_snapshot(t), t["tools"]).count() == 0


def test_spend_summary_before_and_after_flagging(t):
    assert tuple(reports.spend_summary(t["subscriptions"]).first()) == (D("820.01"), D("60.00"))
    assert tuple(reports.spend_summary(flagged_snapshot(t)).first()) == (D("820.01"), D("560.01"))


def test_review_candidates_include_exactly_half(t):
    rows = usage.review_candidates(t["subscription_seats"], t["usage_events"], edge.AS_OF, edge.DAYS).collect()
    assert sorted(r.subscription_id for r in rows) == [1, 3, 4, 6]


def test_flagging_changes_active_candidates_once(t):
    once = flagged_snapshot(t)
    changed = transitions.status_changes(t["subscriptions"], once).collect()
    assert sorted(r.subscription_id for r in changed) == [1, 3]
    candidates = usage.review_candidates(t["subscription_seats"], t["usage_events"], edge.AS_OF, edge.DAYS)
    twice = transitions.flag_idle_subscriptions(once, candidates)
    assert transitions.status_changes(once, twice).count() == 0


def test_flagged_subscriptions_before_and_after(t):
    before = reports.flagged_subscriptions(t["subscriptions"], t["tools"]).collect()
    assert [r.subscription_id for r in before] == [6]
    after = reports.flagged_subscriptions(flagged_snapshot(t), t["tools"]).collect()
    assert [r.subscription_id for r in after] == [1, 3, 6]
    assert all(r.idle_seat_count == 0 and r.estimated_wasted_spend == D("0.00") for r in after)


def test_remove_seats_flags_only_emptied(spark, t):
    removals = spark.createDataFrame(
        [(1, 4, 1), (2, 7, 5), (3, 5, 1), (4, 4, 1)], "removal_id long, subscription_id long, user_id long"
    )
    result = transitions.remove_seats(t["subscriptions"], t["subscription_seats"], removals)
    assert result.seats.count() == 12
    assert [r.subscription_id for r in result.emptied.collect()] == [4]
    statuses = {r.subscription_id: r.status for r in result.subscriptions.collect()}
    # The last seat of a cancelled subscription puts it under review too.
    assert statuses[4] == "UNDER_REVIEW"
    assert statuses[5] == "ACTIVE" and statuses[7] == "ACTIVE"


def test_reset_status(t):
    flagged = flagged_snapshot(t)
    all_active = transitions.reset_status(flagged).collect()
    assert {r.status for r in all_active} == {"ACTIVE"}
    only_review = {r.subscription_id: r.status for r in transitions.reset_status(flagged, True).collect()}
    assert only_review[4] == "CANCELLED" and only_review[1] == "ACTIVE" and only_review[6] == "ACTIVE"
