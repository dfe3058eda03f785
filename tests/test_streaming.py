"""Streaming jobs end equal to their batch counterparts, also across restarts."""

import datetime as dt
import time
from decimal import Decimal


from seatwise.operators import changes, reports, transitions
from seatwise.operators.usage import seat_last_used
from seatwise.schemas import SCHEMAS
from seatwise.sources.ingest import read_event_table, read_quarantine
from seatwise.streaming.ingest import start_usage_ingest
from seatwise.streaming.seat_usage import (
    compact_seat_last_used,
    current_idle_subscriptions,
    current_seat_last_used,
    start_recent_use,
    start_seat_last_used,
)
from seatwise.streaming.sources import table_stream
from seatwise.streaming.subscriptions import (
    current_subscriptions,
    publish_after_removals,
    start_seat_removals,
    start_subscription_upserts,
)
from tests import edge


def land(spark, folder, name, batches):
    """Write each batch of rows as one file, oldest first."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{i}")
        part = [p for p in spark.sparkContext._jvm.java.io.File(f"{folder}/tmp{i}").list() if p.startswith("part-")][0]
        src = spark.sparkContext._jvm.java.io.File(f"{folder}/tmp{i}/{part}")
        dst = spark.sparkContext._jvm.java.io.File(f"{folder}/landing/{i:04d}.parquet")
        dst.getParentFile().mkdirs()
        src.renameTo(dst)
        time.sleep(0.02)
    return f"{folder}/landing"


def run_in_two_parts(spark, folder, name, batches, start):
    """Run a stream over the first batches, stop, then start it again once the others have landed."""
    landing = land(spark, folder, name, batches[:-1])
    start(table_stream(spark, name, landing)).awaitTermination()
    land(spark, f"{folder}/later", name, batches[-1:])
    late = spark.sparkContext._jvm.java.io.File(f"{folder}/later/landing/0000.parquet")
    late.renameTo(spark.sparkContext._jvm.java.io.File(f"{landing}/{len(batches):04d}.parquet"))
    start(table_stream(spark, name, landing)).awaitTermination()


def event_rows(spark):
    return [tuple(r) for r in edge.tables(spark)["usage_events"].orderBy("event_id").collect()]


def test_seat_last_used_stream_with_late_and_repeated_events(spark, scratch):
    t = edge.tables(spark)
    rows = event_rows(spark)
    # Out of order: newest first, then older ones, then copies.
    landing = land(spark, scratch, "usage_events", [rows[::-1][:4], rows[::-1][4:], rows[:3]])
    q = start_seat_last_used(table_stream(spark, "usage_events", landing), f"{scratch}/state", f"{scratch}/ckpt",
                             seats=t["subscription_seats"])
    q.awaitTermination()
    got = current_seat_last_used(spark, t["subscription_seats"], f"{scratch}/state")
    assert sorted(got.collect()) == sorted(seat_last_used(t["subscription_seats"], t["usage_events"]).collect())


def test_seat_last_used_goes_on_after_a_restart_and_a_compaction(spark, scratch):
    t = edge.tables(spark)
    rows, seats = event_rows(spark), t["subscription_seats"]

    def start(stream):
        compact_seat_last_used(spark, f"{scratch}/state")
        return start_seat_last_used(stream, f"{scratch}/state", f"{scratch}/ckpt", seats=seats)

    run_in_two_parts(spark, scratch, "usage_events", [rows[4:8], rows[8:], rows[:1], rows[1:4]], start)
    expected = sorted(seat_last_used(seats, t["usage_events"]).collect())
    assert sorted(current_seat_last_used(spark, seats, f"{scratch}/state").collect()) == expected
    compact_seat_last_used(spark, f"{scratch}/state")
    assert sorted(current_seat_last_used(spark, seats, f"{scratch}/state").collect()) == expected


def test_idle_report_stream(spark, scratch):
    t = edge.tables(spark)
    rows = event_rows(spark)
    landing = land(spark, scratch, "usage_events", [rows[:5], rows[5:]])
    q = start_recent_use(table_stream(spark, "usage_events", landing), f"{scratch}/used", f"{scratch}/ckpt",
                         edge.AS_OF, edge.DAYS)
    q.awaitTermination()
    got = current_idle_subscriptions(spark, t["subscriptions"], t["tools"], t["subscription_seats"], f"{scratch}/used")
    expected = reports.idle_subscriptions(t["subscriptions"], t["tools"], t["subscription_seats"], t["usage_events"],
                                          edge.AS_OF, edge.DAYS)
    assert got.collect() == expected.collect()


def test_ingest_stream_restart_neither_loses_nor_doubles(spark, scratch):
    t = edge.tables(spark)
    rows = event_rows(spark)
    ts = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)
    bad = [(100, 1, None, edge.AS_OF, "LOGIN", ts), (101, 1, 1, edge.AS_OF, "X" * 21, ts)]  # made-up bad pings
    batches = [rows[:4], rows[4:8] + bad, rows[8:] + rows[:2]]
    landing = land(spark, scratch, "usage_events", batches[:2])
    out = dict(table_path=f"{scratch}/events", checkpoint_path=f"{scratch}/ckpt")
    stream = table_stream(spark, "usage_events", landing)
    start_usage_ingest(stream, t["subscriptions"], t["users"], **out).awaitTermination()
    land(spark, f"{scratch}/more", "usage_events", batches[2:])
    more = spark.sparkContext._jvm.java.io.File(f"{scratch}/more/landing/0000.parquet")
    more.renameTo(spark.sparkContext._jvm.java.io.File(f"{landing}/0002.parquet"))
    start_usage_ingest(stream, t["subscriptions"], t["users"], **out).awaitTermination()
    start_usage_ingest(stream, t["subscriptions"], t["users"], **out).awaitTermination()
    accepted = read_event_table(spark, f"{scratch}/events")
    assert sorted(accepted.collect()) == sorted(t["usage_events"].collect())
    quarantined = read_quarantine(spark, f"{scratch}/events")
    assert sorted(r.event_id for r in quarantined.collect()) == [100, 101]


def test_subscription_upsert_stream_ignores_older_changes(spark, scratch):
    t = edge.tables(spark)
    t0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

    def change(cid, sid, cost, hours, status="ACTIVE"):
        return (cid, sid, 1, 2, None, Decimal(cost), 4, dt.date(2024, 7, 1), status, t0 + dt.timedelta(hours=hours))

    batches = [[change(2, 1, "2.00", 5)], [change(1, 1, "1.00", 1), change(3, 9, "3.00", 0, "cancelled")],
               [change(2, 1, "2.00", 5)]]
    start = lambda stream: start_subscription_upserts(stream, f"{scratch}/changes", f"{scratch}/ckpt")
    run_in_two_parts(spark, scratch, "subscription_updates", batches, start)
    got = current_subscriptions(spark, t["subscriptions"], f"{scratch}/changes")
    feed = spark.createDataFrame([r for b in batches for r in b], SCHEMAS["subscription_updates"])
    assert sorted(got.collect()) == sorted(changes.upsert_subscriptions(t["subscriptions"], feed).collect())


def test_seat_removal_stream_equals_batch(spark, scratch):
    t = edge.tables(spark)
    ts = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    batches = [[(1, 4, 1, ts)], [(2, 7, 5, ts), (3, 5, 1, ts)], [(4, 4, 1, ts), (5, 7, 6, ts)]]
    start = lambda stream: start_seat_removals(stream, f"{scratch}/removed", f"{scratch}/ckpt")
    run_in_two_parts(spark, scratch, "seat_removals", batches, start)
    removals = spark.createDataFrame([r for b in batches for r in b], SCHEMAS["seat_removals"])
    expected = transitions.remove_seats(t["subscriptions"], t["subscription_seats"], removals)
    published = publish_after_removals(spark, t["subscriptions"], t["subscription_seats"], f"{scratch}/removed", f"{scratch}/tables")
    assert sorted(r[0] for r in published["emptied_subscriptions"].collect()) == [4, 7]
    assert sorted(published["subscriptions"].collect()) == sorted(expected.subscriptions.collect())
    assert sorted(published["subscription_seats"].collect()) == sorted(expected.seats.collect())
