"""Renewals against a brute-force anniversary search; log compaction is idempotent."""

import datetime as dt
from decimal import Decimal

from seatwise.operators import reports, usage
from seatwise.schemas import SCHEMAS
from seatwise.sources.tables import read_tables
from tests import edge

AS_OF = dt.date(2026, 6, 30)


def _next_anniversary(start, day):
    years = 1
    while True:
        y = start.year + years
        try:
            cand = start.replace(year=y)
        except ValueError:
            cand = dt.date(y, 2, 28)
        if cand >= day:
            return cand
        years += 1


def test_renewals_due_match_brute_force(spark):
    starts = [dt.date(2025, 7, 10), dt.date(2024, 7, 31), dt.date(2026, 7, 5), dt.date(2025, 6, 30),
              dt.date(2024, 2, 29), dt.date(2023, 7, 15), dt.date(2021, 7, 1), dt.date(2026, 6, 30)]
    statuses = ["ACTIVE", "ACTIVE", "ACTIVE", "under_review ", "ACTIVE", "cancelled", "ACTIVE", "ACTIVE"]
    subs = spark.createDataFrame(
        [(i + 1, 1, 1, None, Decimal("10.00"), 1, s, st) for i, (s, st) in enumerate(zip(starts, statuses))],
        SCHEMAS["subscriptions"],
    )
    # Recorded dates: one that counts, one that has passed (rolled on by a year), one missing.
    recorded = {1: dt.date(2026, 9, 1), 5: dt.date(2025, 7, 20), 7: None}
    renewals = spark.createDataFrame(list(recorded.items()), SCHEMAS["subscription_renewals"])
    t = edge.tables(spark)
    idle = reports.idle_subscriptions(subs, t["tools"], t["subscription_seats"].where("false"), t["usage_events"], AS_OF)
    got = {r.subscription_id: r.renewal_date for r in reports.renewals_due(subs, renewals, t["tools"], idle, AS_OF).collect()}
    expected = {}
    for i, (s, st) in enumerate(zip(starts, statuses)):
        if st.strip().upper() == "CANCELLED":
            continue
        known = recorded.get(i + 1)
        renewal = known if known and known >= AS_OF else _next_anniversary(known or s, AS_OF)
        if renewal <= AS_OF + dt.timedelta(days=30):
            expected[i + 1] = renewal
    assert got == expected


def test_dedupe_is_idempotent_and_changes_no_report(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/odd")
    once = usage.dedupe_usage_events(t["usage_events"])
    twice = usage.dedupe_usage_events(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == t["usage_events"].select("event_id").distinct().count()
    before = reports.idle_subscriptions(t["subscriptions"], t["tools"], t["subscription_seats"], t["usage_events"])
    after = reports.idle_subscriptions(t["subscriptions"], t["tools"], t["subscription_seats"], once)
    assert before.collect() == after.collect()


def test_dedupe_sorts_no_rows_as_they_are_read(spark):
    moment = dt.datetime(2026, 1, 2)
    rows = [(n % 40, 1, 2, dt.date(2026, 1, 1), "LOGIN", moment) for n in range(100)]
    once = usage.dedupe_usage_events(spark.createDataFrame(rows, SCHEMAS["usage_events"]))
    plan = once._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.rsplit("Exchange", 1)[1]
    assert "Sort" in plan and "Sort" not in before_shuffle
    assert sorted(r.event_id for r in once.collect()) == list(range(40))
