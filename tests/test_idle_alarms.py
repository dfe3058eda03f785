"""Idle alarms: timers, late usage, restarts, and agreement with the idle counts of every day."""

import datetime as dt
import random

from pyspark.sql import functions as F

from seatwise.operators import spells, usage
from seatwise.schemas import USAGE_EVENTS
from seatwise.streaming.idle_alarms import current_idle_alarms, follow_seat, start_idle_alarms
from seatwise.streaming.sources import table_stream

DAY = 86_400_000


class Seat:
    """Stands in for the state that Spark keeps for one seat."""

    def __init__(self, follow):
        self.follow, self.exists, self.get, self.timer, self.now = follow, False, None, None, 0

    def getCurrentProcessingTimeMs(self):
        return self.now * DAY

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutDuration(self, ms):
        self.timer = self.now + ms // DAY

    def on(self, day, *used):
        """Alarms told on a day, after usage arrived or, without any, when the timer went off."""
        import pandas as pd

        self.now, self.timer = day, None
        frames = [pd.DataFrame({"day": list(used)})] if used else []
        told = [frame.drop(columns=["subscription_id", "user_id", "number"]) for frame in self.follow((1, 2), iter(frames), self)]
        as_day = lambda d: None if d is None or d != d else (d - dt.date(1970, 1, 1)).days
        return [tuple(map(as_day, row)) for frame in told for row in frame.itertuples(index=False)]


def test_alarms_come_with_the_clock_and_go_with_late_usage():
    seat = Seat(follow_seat(days=10, as_of=None))
    assert seat.on(100, 100) == [] and seat.timer == 111
    assert seat.on(105, 104) == [] and seat.timer == 115
    assert seat.on(115) == [(104, 115, None)] and seat.timer is None  # no event arrived
    assert seat.on(116, 110) == [(None, None, None)] and seat.timer == 121  # late: it was in use
    assert seat.on(121) == [(110, 121, None)]
    assert seat.on(130, 130) == [(110, 121, 130)] and seat.timer == 141
    assert seat.on(131, 125) == [(110, 121, 125)]  # corrected
    assert seat.on(132, 125) == []  # known already


def test_stream_equals_batch_and_the_counts_of_every_day(spark, scratch):
    pick = random.Random(4)
    start = dt.date(2026, 1, 1)
    rows = [(i, 1 + i % 2, pick.randrange(6), start + dt.timedelta(pick.randrange(80)), "LOGIN", dt.datetime(2026, 4, 1)) for i in range(60)]
    events = spark.createDataFrame(rows + rows[:9], USAGE_EVENTS)
    seats = spark.createDataFrame([(s, u) for s in (1, 2, 3) for u in range(5)], "subscription_id long, user_id long")
    as_of, days = start + dt.timedelta(75), 7
    alarms = spells.idle_alarms(seats, events, as_of, days)

    for part in range(3):  # each part is a run of its own, stopped and started again
        events.where(F.col("event_id") % 3 == part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        start_idle_alarms(table_stream(spark, "usage_events", f"{scratch}/in"), seats, f"{scratch}/out", f"{scratch}/check", as_of, days).awaitTermination()
    want = sorted(map(str, alarms.collect()))
    assert want and sorted(map(str, current_idle_alarms(spark, f"{scratch}/out").collect())) == want

    found = alarms.collect()
    pairs = {tuple(r) for r in seats.collect()}
    for day in (start + dt.timedelta(i) for i in range(0, 76, 15)):
        idle = {(r.subscription_id, r.user_id) for r in found if r.idle_since <= day and (r.resumed_on is None or r.resumed_on > day)}
        idle |= pairs - {(r[1], r[2]) for r in rows if r[3] <= day}
        counts = usage.seat_idle_counts(seats, events.where(F.col("event_date") <= F.lit(day)), day, days).collect()
        assert {r.subscription_id: r.idle_seats for r in counts} == {s: sum(p[0] == s for p in idle) for s in (1, 2, 3)}
