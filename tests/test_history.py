"""Multi-day idle reports equal their one-day counterparts evaluated day by day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatwise.__main__ import job_options
from seatwise.operators import reports
from seatwise.plans import history, jobs
from seatwise.sources.tables import read_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return read_tables(spark, f"{data_dir}/odd")


def test_month_ends():
    days = history.month_ends("2025-08-31", "2026-06-30")
    assert len(days) == 11 and days[0] == dt.date(2025, 8, 31) and days[6] == dt.date(2026, 2, 28)


def test_idle_counts_by_day_equal_point_in_time(t):
    days = [dt.date(2025, 9, 30), dt.date(2026, 1, 31), dt.date(2026, 6, 30)]
    many = history.idle_counts_by_day(t["subscription_seats"], t["usage_events"], days, 60)
    got = {(r.subscription_id, r.as_of): (r.total_seats, r.idle_seats) for r in many.collect()}
    from seatwise.operators.usage import seat_idle_counts

    for day in days:
        known = t["usage_events"].where(F.col("event_date") <= F.lit(day))
        for r in seat_idle_counts(t["subscription_seats"], known, day, 60).collect():
            assert got[(r.subscription_id, day)] == (r.total_seats, r.idle_seats)


def test_more_days_than_one_mask_holds(spark):
    seats = spark.createDataFrame([(1, 7, 1), (2, 7, 2)], "seat_id long, subscription_id long, user_id long")
    start = dt.date(2026, 1, 1)
    events = spark.createDataFrame([(7, 1, start + dt.timedelta(days=95))], "subscription_id long, user_id long, event_date date")
    days = history.day_range(start, start + dt.timedelta(days=139))
    got = {r.as_of: r.idle_seats for r in history.idle_counts_by_day(seats, events, days, 40).collect()}
    assert got == {d: 1 if 95 <= i <= 135 else 2 for i, d in enumerate(days)}


def test_monthly_history_equals_point_in_time_audits(t):
    hist = {r.as_of: r for r in history.monthly_waste_history(
        t["subscriptions"], t["tools"], t["subscription_seats"], t["usage_events"]).collect()}
    for day in (dt.date(2025, 8, 31), dt.date(2026, 3, 31)):
        pit = history.point_in_time_audit(t["subscriptions"], t["tools"], t["subscription_seats"], t["usage_events"], day)
        total = reports.total_wasted_spend(pit).first()[0]
        assert hist[day].idle_subscriptions == pit.count()
        assert hist[day].total_wasted_spend == total


def test_threshold_sweep_is_monotone_and_matches_reports(t):
    rows = history.idle_threshold_sweep(t["subscriptions"], t["tools"], t["subscription_seats"], t["usage_events"]).collect()
    assert [r.days for r in rows] == [30, 60, 90, 180]
    for a, b in zip(rows, rows[1:]):
        assert a.subscriptions >= b.subscriptions and a.idle_seats >= b.idle_seats
        assert a.total_wasted_spend >= b.total_wasted_spend
    idle60 = reports.idle_subscriptions(t["subscriptions"], t["tools"], t["subscription_seats"], t["usage_events"])
    assert rows[1].subscriptions == idle60.count()


def test_jobs_take_another_day_and_threshold(spark, data_dir, t):
    got = jobs.idle_subscriptions(spark, f"{data_dir}/odd", as_of="2026-02-28", days=30)
    want = reports.idle_subscriptions(t["subscriptions"], t["tools"], t["subscription_seats"], t["usage_events"], "2026-02-28", 30)
    usual = jobs.idle_subscriptions(spark, f"{data_dir}/odd")
    assert sorted(got.collect()) == sorted(want.collect()) != sorted(usual.collect())


def test_command_line_options():
    assert job_options(jobs.review_candidates, {"as_of": None, "days": 30}) == {"days": 30}
    with pytest.raises(ValueError, match="--as-of"):
        job_options(jobs.spend_summary, {"as_of": "2026-02-28"})
