"""Properties of idle detection, waste and flagging that hold on any data."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatwise.functions.columns import prorated_amount
from seatwise.operators import reports, transitions, usage
from seatwise.sources.tables import read_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return read_tables(spark, f"{data_dir}/sf0.01")


def _idle_total(t, days):
    return usage.seat_idle_counts(t["subscription_seats"], t["usage_events"], days=days).agg(
        F.sum("idle_seats")
    ).first()[0]


def test_raising_days_never_adds_idle_seats(t):
    totals = [_idle_total(t, d) for d in (15, 30, 60, 90, 180, 365)]
    assert totals == sorted(totals, reverse=True)


def test_repeated_events_and_seats_change_nothing(t):
    base = reports.idle_subscriptions(t["subscriptions"], t["tools"], t["subscription_seats"], t["usage_events"])
    doubled = reports.idle_subscriptions(
        t["subscriptions"], t["tools"],
        t["subscription_seats"].unionAll(t["subscription_seats"]),
        t["usage_events"].unionAll(t["usage_events"]),
    )
    assert base.collect() == doubled.collect()


def test_flagging_keeps_spend_and_is_idempotent(t):
    candidates = usage.review_candidates(t["subscription_seats"], t["usage_events"])
    once = transitions.flag_idle_subscriptions(t["subscriptions"], candidates)
    twice = transitions.flag_idle_subscriptions(once, candidates)
    assert reports.spend_summary(once).first()[0] == reports.spend_summary(t["subscriptions"]).first()[0]
    assert transitions.status_changes(once, twice).count() == 0
    dry = transitions.flag_dry_run(t["subscriptions"], candidates)
    changed = transitions.status_changes(t["subscriptions"], once)
    assert sorted(r[0] for r in dry.select("subscription_id").collect()) == sorted(
        r[0] for r in changed.select("subscription_id").collect()
    )


def test_active_report_is_idle_report_restricted_to_active(t):
    idle = reports.idle_subscriptions(t["subscriptions"], t["tools"], t["subscription_seats"], t["usage_events"])
    active_ids = t["subscriptions"].where(F.upper(F.trim("status")) == "ACTIVE").select("subscription_id")
    expected = idle.join(active_ids, "subscription_id").select(
        "subscription_id", "idle_seat_count"
    ).collect()
    got = reports.active_idle_subscriptions(
        t["subscriptions"], t["tools"], t["subscription_seats"], t["usage_events"]
    ).select("subscription_id", F.col("seats_with_no_recent_use").alias("idle_seat_count")).collect()
    assert sorted(got) == sorted(expected)


def _exact(cost, count, purchased):
    if purchased == 0:
        return Decimal("0.00")
    value = Decimal(cost) * count / Decimal(purchased)
    sign = -1 if value < 0 else 1
    return sign * abs(value).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.decimals(min_value=-99999999, max_value=99999999, places=2, allow_nan=False),
            st.integers(min_value=0, max_value=10**7),
            st.integers(min_value=-5, max_value=10**8),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_prorated_amount_is_exact_and_rounds_halves_away_from_zero(spark, rows):
    df = spark.createDataFrame(rows, "cost decimal(10,2), n long, p int")
    got = [r[0] for r in df.select(prorated_amount("cost", "n", "p")).collect()]
    assert got == [_exact(c, n, p) for c, n, p in rows]


def test_prorated_amount_half_cent_ties(spark):
    rows = [(Decimal("100.01"), 3, 6), (Decimal("-100.01"), 3, 6), (Decimal("0.01"), 1, 2), (Decimal("0.05"), 1, 10)]
    df = spark.createDataFrame(rows, "cost decimal(10,2), n long, p int")
    got = [r[0] for r in df.select(prorated_amount("cost", "n", "p")).collect()]
    assert got == [Decimal("50.01"), Decimal("-50.01"), Decimal("0.01"), Decimal("0.01")]


def test_cutoff_day_is_recent_use(spark):
    seats = spark.createDataFrame([(1, 1, 1), (2, 1, 2)], "seat_id long, subscription_id long, user_id long")
    day = dt.date(2026, 6, 30)
    events = spark.createDataFrame(
        [(1, 1, 1, dt.date(2026, 5, 1)), (2, 1, 2, dt.date(2026, 4, 30))],
        "event_id long, subscription_id long, user_id long, event_date date",
    )
    row = usage.seat_idle_counts(seats, events, day, 60).first()
    assert (row.total_seats, row.idle_seats) == (2, 1)


def test_results_do_not_depend_on_the_session_time_zone(spark, t):
    from seatwise.operators.usage import delivery_lag_profile, late_usage_corrections

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        late_utc = sorted(late_usage_corrections(t["subscription_seats"], t["usage_events"]).collect())
        lag_utc = delivery_lag_profile(t["usage_events"], "UTC").collect()
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        late_far = sorted(late_usage_corrections(t["subscription_seats"], t["usage_events"]).collect())
        lag_far = delivery_lag_profile(t["usage_events"], "Pacific/Kiritimati").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert late_utc == late_far
    assert lag_utc == lag_far
