"""Basic audit guarantees on a realistic sample, each status reset to ACTIVE first."""

import pytest
from pyspark.sql import functions as F

from seatwise.operators import overlaps, reports, transitions, usage
from seatwise.sources.tables import read_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    tables = read_tables(spark, f"{data_dir}/sf0.01")
    tables["subscriptions"] = transitions.reset_status(tables["subscriptions"])
    return tables


def idle(t):
    return reports.idle_subscriptions(t["subscriptions"], t["tools"], t["subscription_seats"], t["usage_events"])


def test_idle_report_is_not_empty(t):
    assert idle(t).count() > 0


def test_waste_is_not_negative_for_non_negative_cost(t):
    assert idle(t).where("monthly_cost >= 0 AND estimated_wasted_spend < 0").count() == 0


def test_idle_seats_within_purchased_when_not_over_assigned(t):
    assigned = usage.seat_idle_counts(t["subscription_seats"], t["usage_events"]).select("subscription_id", "total_seats")
    rows = idle(t).join(assigned, "subscription_id").where("total_seats <= seats_purchased")
    assert rows.where("idle_seat_count > seats_purchased").count() == 0


def test_overlaps_cover_several_categories(t):
    cats = overlaps.category_overlaps(t["subscriptions"], t["tools"]).select(F.lower("category")).distinct().count()
    assert cats >= 4


def test_total_spend_covers_flagged_spend_for_non_negative_costs(t):
    subs = t["subscriptions"].where("monthly_cost >= 0")
    candidates = usage.review_candidates(t["subscription_seats"], t["usage_events"])
    row = reports.spend_summary(transitions.flag_idle_subscriptions(subs, candidates)).first()
    assert row.total_monthly_spend >= row.flagged_monthly_spend > 0


def test_flag_count_equals_flagged_list_after_reset(t):
    candidates = usage.review_candidates(t["subscription_seats"], t["usage_events"])
    flagged = transitions.flag_idle_subscriptions(t["subscriptions"], candidates)
    changed = transitions.status_changes(t["subscriptions"], flagged).count()
    with_tool = flagged.join(t["tools"].select("tool_id"), "tool_id", "left_semi")
    assert changed > 0
    assert reports.flagged_subscriptions(flagged, t["tools"]).count() == with_tool.where("status = 'UNDER_REVIEW'").count()
    assert changed == flagged.where("status = 'UNDER_REVIEW'").count()


def test_flagging_twice_changes_nothing(t):
    candidates = usage.review_candidates(t["subscription_seats"], t["usage_events"])
    once = transitions.flag_idle_subscriptions(t["subscriptions"], candidates)
    twice = transitions.flag_idle_subscriptions(once, candidates)
    assert transitions.status_changes(once, twice).count() == 0
    assert sorted(once.collect()) == sorted(twice.collect())
