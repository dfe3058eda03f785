"""The one-pass multi-day idle counts equal a naive day-by-day count on random data."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from seatwise.plans.history import idle_counts_by_day

BASE = dt.date(2026, 1, 1)


@settings(max_examples=15, deadline=None)
@given(
    seats=st.lists(st.tuples(st.integers(1, 3), st.integers(1, 4)), min_size=1, max_size=8, unique=True),
    uses=st.lists(st.tuples(st.integers(1, 3), st.integers(1, 5), st.integers(-40, 120)), max_size=30),
    eval_offsets=st.lists(st.integers(0, 100), min_size=1, max_size=5, unique=True),
    days=st.integers(1, 45),
)
def test_matches_naive_count(spark, seats, uses, eval_offsets, days):
    seat_df = spark.createDataFrame(
        [(i, s, u) for i, (s, u) in enumerate(seats)], "seat_id long, subscription_id long, user_id long"
    )
    event_rows = [(i, s, u, BASE + dt.timedelta(days=o)) for i, (s, u, o) in enumerate(uses)]
    events = spark.createDataFrame(
        event_rows, "event_id long, subscription_id long, user_id long, event_date date"
    )
    eval_days = [BASE + dt.timedelta(days=o) for o in eval_offsets]
    got = {(r.subscription_id, r.as_of): (r.total_seats, r.idle_seats)
           for r in idle_counts_by_day(seat_df, events, eval_days, days).collect()}
    expected = {}
    for d in eval_days:
        for sub in {s for s, _ in seats}:
            holders = [u for s, u in seats if s == sub]
            used = {
                u for _, s, u, e in event_rows
                if s == sub and u in holders and d - dt.timedelta(days=days) <= e <= d
            }
            expected[(sub, d)] = (len(holders), len(holders) - len(used))
    assert got == expected
