"""Alarms for seats that turn idle, raised on the day although no event arrives then.

Seats keep their spells of use as streaming state, with a timer for the next day on
which one turns idle unless it is used again.  The clock sets timers off, not later
events, so no usage is too late: a ping that arrives after its alarm withdraws or
corrects it.  Each change appends the seat's whole list of alarms under a new number,
and the list with the highest number counts, so a batch that is replayed after a
failure changes nothing.

Seats are followed in groups, many in one call, because a call from Spark costs far
more than following one seat.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatwise.functions.columns import DEFAULT_DAYS, as_date
from seatwise.operators.usage import seat_pairs
from seatwise.schemas import SEAT_KEY
from seatwise.sources import files
from seatwise.streaming.seat_usage import start_appending

_ALARM = "subscription_id bigint, user_id bigint, number int, last_used_date date, idle_since date, resumed_on date"
# Seats in order, each with the number of its latest list and the alarms in it; then their spells in order.
_STATE = """subscriptions array<bigint>, users array<bigint>, numbers array<int>, alarms array<int>,
    seats array<int>, first_days array<int>, last_days array<int>"""
_GROUPS = 2048  # of seats; part of what a checkpoint folder holds


def follow_seats(days: int, as_of: int | None) -> Callable:
    """What a group of seats does with new usage, or when its timer goes off. Days are counted from 1970."""
    day_ms = 86_400_000

    def follow(key, frames, state):
        known = state.get if state.exists else ([],) * 7
        subs, users, numbers, alarms, seat, first, last = (np.array(column, "int64") for column in known)
        used = [frame[["subscription_id", "user_id", "day"]].drop_duplicates().to_numpy("int64") for frame in frames]
        new = np.concatenate([np.empty((0, 3), "int64"), *used])  # none when the timer went off

        # Known spells and new days of use, by seat and first day; `was` is the seat's place in the state.
        was = np.concatenate([seat, np.full(len(new), -1)])
        sub, user = np.concatenate([subs[seat], new[:, 0]]), np.concatenate([users[seat], new[:, 1]])
        first, last = np.concatenate([first, new[:, 2]]), np.concatenate([last, new[:, 2]])
        order = np.lexsort((first, user, sub))
        was, sub, user, first, last = (column[order] for column in (was, sub, user, first, last))
        new_seat = np.append(True, (sub[1:] != sub[:-1]) | (user[1:] != user[:-1]))
        seat = np.cumsum(new_seat) - 1
        until = np.maximum.accumulate((seat << 32) + last) - (seat << 32)  # latest use of the seat so far
        begins = np.flatnonzero(new_seat | np.append(True, first[1:] > until[:-1] + days + 1))

        # A spell is as before if it holds one known spell of its own length.
        held = np.add.reduceat((was >= 0).astype("int64"), begins)
        length = np.add.reduceat(np.where(was >= 0, last - first, 0), begins)
        seats = np.flatnonzero(new_seat)
        subs, users, was = sub[seats], user[seats], np.maximum.reduceat(was, seats)
        seat, first, last = seat[begins], first[begins], until[np.append(begins[1:], len(until)) - 1]
        changed = np.bincount(seat[(held != 1) | (length != last - first)], minlength=len(seats)) > 0

        now = state.getCurrentProcessingTimeMs()
        today = now // day_ms if as_of is None else min(now // day_ms, as_of)
        idle_since = last + days + 1
        raised = idle_since <= today
        before = np.where(was >= 0, np.append(alarms, 0)[was], 0)
        alarms = np.bincount(seat[raised], minlength=len(seats))
        news = (alarms != before) | (changed & (before > 0))
        numbers = np.where(was >= 0, np.append(numbers, 0)[was], 0) + news
        state.update(tuple(column.tolist() for column in (subs, users, numbers, alarms, seat, first, last)))
        coming = idle_since[~raised & (True if as_of is None else idle_since <= as_of)]
        if len(coming):
            state.setTimeoutDuration(max(1, int(coming.min()) * day_ms - now))
        if news.any():
            resumed = np.append(first[1:], 0).astype("datetime64[D]")
            resumed[np.append(seat[1:] != seat[:-1], True)] = None
            told = raised & news[seat]
            withdrawn = np.flatnonzero(news & (alarms == 0))  # an empty list withdraws earlier alarms
            of = np.concatenate([seat[told], withdrawn])
            dates = lambda column: [*column[told].astype("datetime64[D]").astype(object), *[None] * len(withdrawn)]
            yield pd.DataFrame({
                "subscription_id": subs[of], "user_id": users[of], "number": numbers[of],
                "last_used_date": pd.Series(dates(last), dtype=object), "idle_since": pd.Series(dates(idle_since), dtype=object),
                "resumed_on": pd.Series(dates(resumed), dtype=object)})

    return follow


def follow_seat(days: int, as_of: int | None) -> Callable:
    """The same for a single seat, whose key is (subscription_id, user_id)."""
    follow = follow_seats(days, as_of)

    def follow_one(key, frames, state):
        return follow(key, (frame.assign(subscription_id=key[0], user_id=key[1]) for frame in frames), state)

    return follow_one


def start_idle_alarms(
    stream: DataFrame, seats: DataFrame, out_path: str, checkpoint_path: str,
    as_of=None, days: int = DEFAULT_DAYS, processing_time: str | None = None,
) -> StreamingQuery:
    """Follow the usage of every seat and append its alarms below `out_path`.

    With `as_of`, usage after that day is ignored and no later alarm is raised, as in
    a replay.  State lives in the checkpoint folder and survives restarts; it holds a
    seat's spells of use, not its events.
    """
    used = stream.where(F.col("user_id").isNotNull())
    if as_of is not None:
        used = used.where(F.col("event_date") <= F.lit(as_date(as_of)))
    last_day = None if as_of is None else (as_date(as_of) - as_date("1970-01-01")).days
    followed = (
        used.join(seat_pairs(seats), SEAT_KEY, "left_semi")
        .select(*SEAT_KEY, F.unix_date("event_date").alias("day"), F.pmod(F.xxhash64(*SEAT_KEY), F.lit(_GROUPS)).alias("seats"))
        .groupBy("seats")
        .applyInPandasWithState(follow_seats(int(days), last_day), _ALARM, _STATE, "append", "ProcessingTimeTimeout")
    )
    # Timers keep a stream busy without input. One that is to end with its input must not wait for them;
    # those that are due go off with the next input.
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    session = stream.sparkSession.conf
    before = session.get(setting)
    session.set(setting, "true" if processing_time else "false")
    try:
        return start_appending(followed, out_path, checkpoint_path, "append", processing_time)
    finally:
        session.set(setting, before)


def current_idle_alarms(spark: SparkSession, out_path: str) -> DataFrame:
    """Every alarm that stands: subscription_id, user_id, last_used_date, idle_since, resumed_on."""
    rows = spark.read.schema(_ALARM).parquet(out_path) if files.exists(spark, out_path) else spark.createDataFrame([], _ALARM)
    alarm = F.struct("last_used_date", "idle_since", "resumed_on")
    lists = rows.groupBy(*SEAT_KEY, "number").agg(F.collect_set(alarm).alias("alarms"))
    return lists.groupBy(*SEAT_KEY).agg(F.max_by("alarms", "number").alias("alarms")).select(
        *SEAT_KEY, F.inline("alarms")).where(F.col("idle_since").isNotNull())
