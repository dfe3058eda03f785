"""Change feed: merge, checked append, dense new ids and seat provisioning."""

import datetime as dt
from decimal import Decimal

import pytest

from seatwise.operators import changes
from seatwise.schemas import SCHEMAS
from seatwise.sources import loading
from seatwise.sources.snapshots import SnapshotStore
from tests import edge

T0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def feed(spark, rows):
    full = [
        (cid, sid, team, tool, plan, Decimal(cost), seats, dt.date(2024, 7, 1), status, T0 + dt.timedelta(hours=h))
        for cid, sid, team, tool, plan, cost, seats, status, h in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["subscription_updates"])


def test_upsert_takes_latest_change_and_keeps_the_rest(spark):
    t = edge.tables(spark)
    updates = feed(spark, [
        (10, 1, 1, 2, "Team", "1.00", 4, "cancelled", 1),
        (11, 1, 1, 2, "Team", "2.00", 4, "ACTIVE", 1),   # same time, greater change id wins
        (12, 1, 1, 2, "Team", "3.00", 4, "ACTIVE", 0),   # older change
        (13, 9, 2, 5, None, "5.00", 1, "ACTIVE", 2),     # new subscription
        (13, 9, 2, 5, None, "5.00", 1, "ACTIVE", 2),     # repeated row
    ])
    merged = {r.subscription_id: r for r in changes.upsert_subscriptions(t["subscriptions"], updates).collect()}
    assert len(merged) == 8
    assert merged[1].monthly_cost == Decimal("2.00") and merged[1].status == "ACTIVE"
    assert merged[9].plan_name is None
    assert merged[2] == t["subscriptions"].where("subscription_id = 2").first()
    again = changes.upsert_subscriptions(changes.upsert_subscriptions(t["subscriptions"], updates), updates)
    assert sorted(again.collect()) == sorted(merged.values())


def test_append_accepts_a_clean_batch_with_defaults(spark, scratch):
    t = edge.tables(spark)
    store = SnapshotStore(spark, f"{scratch}/store")
    store.publish(t, kind="test")
    updates = feed(spark, [(20, 8, 2, 5, "Pro", "9.99", 7, "CANCELLED", 0)])
    result = loading.append_subscriptions(store, updates, f"{scratch}/violations")
    assert result.accepted
    row = result.snapshot.table("subscriptions").where("subscription_id = 8").first()
    assert (row.seats_purchased, row.status) == (1, "ACTIVE")
    assert result.snapshot.table("subscriptions").count() == 8


@pytest.mark.parametrize(
    "row",
    [
        (21, 8, 1, 2, "Team", "1.00", 1, "ACTIVE", 0),      # team 1 already pays for tool 2
        (22, 8, 99, 5, "Team", "1.00", 1, "ACTIVE", 0),     # no such team
        (23, 8, 2, 99, "Team", "1.00", 1, "ACTIVE", 0),     # no such tool
        (24, 8, 2, 5, "x" * 101, "1.00", 1, "ACTIVE", 0),   # plan name too long
    ],
)
def test_append_refuses_the_whole_batch(spark, scratch, row):
    t = edge.tables(spark)
    store = SnapshotStore(spark, f"{scratch}/store")
    first = store.publish(t, kind="test")
    updates = feed(spark, [(30, 10, 2, 5, "Ok", "1.00", 1, "ACTIVE", 0), row])
    result = loading.append_subscriptions(store, updates, f"{scratch}/violations")
    assert not result.accepted
    assert result.violations.count() >= 1
    assert store.latest().version == first.version
    assert result.snapshot.table("subscriptions").count() == 7


def test_assign_keys_dense_ordered_and_stable(spark):
    t = edge.tables(spark)
    rows = [(100 + i, 50 + i, 2, 5, None, "1.00", 1, "ACTIVE", (i * 7) % 5) for i in range(12)]
    rows.append((200, 1, 1, 2, None, "1.00", 1, "ACTIVE", 0))  # existing subscription: no new id
    updates = feed(spark, rows + rows[:3])
    keys = changes.assign_keys(t["subscriptions"], updates, partitions=4)
    got = sorted((r.new_id, r.change_id) for r in keys.collect())
    order = sorted(rows[:12], key=lambda r: (r[8], r[0]))
    assert got == [(7 + i + 1, r[0]) for i, r in enumerate(order)]
    assert sorted(changes.assign_keys(t["subscriptions"], updates, partitions=3).collect()) == sorted(keys.collect())


def test_provision_seats_for_new_subscriptions(spark):
    t = edge.tables(spark)
    updates = feed(spark, [
        (40, 8, 1, 5, None, "10.00", 1, "ACTIVE", 0),
        (41, 9, 3, 5, None, "10.00", 1, "ACTIVE", 0),  # a team without users
    ])
    result = changes.provision_seats(t["subscriptions"], updates, t["users"], "2024-07-01")
    seats = sorted((r.subscription_id, r.user_id) for r in result.seats.collect())
    assert seats == [(8, 1), (8, 2), (8, 3), (8, 4)]
    sized = {r.subscription_id: r.seats_purchased for r in result.subscriptions.collect()}
    assert sized == {8: 4, 9: 0}


def test_renumbered_subscriptions_and_their_seats(spark):
    t = edge.tables(spark)
    updates = feed(spark, [
        (50, 900, 1, 5, None, "10.00", 1, "ACTIVE", 1),
        (51, 901, 2, 5, None, "20.00", 1, "ACTIVE", 0),
        (52, 900, 1, 5, "Pro", "12.00", 1, "ACTIVE", 2),   # later change of 900
    ])
    renumbered = changes.renumber_new_subscriptions(t["subscriptions"], updates, partitions=2)
    rows = {r.feed_subscription_id: r for r in renumbered.collect()}
    # Changes in order: 51 (8), 50 (9), 52 (10); each subscription takes its latest change's id.
    assert rows[901].subscription_id == 8 and rows[900].subscription_id == 10
    assert rows[900].plan_name == "Pro"
    seats = changes.provision_seats(t["subscriptions"], updates, t["users"], "2024-07-01").seats
    moved = changes.repoint_children(seats, renumbered)
    assert sorted({r.subscription_id for r in moved.collect()}) == [8, 10]
    assert moved.count() == seats.count()


def test_history_has_no_gaps_and_ends_with_the_merged_table(spark):
    t = edge.tables(spark)
    # Subscription 1 changes every 10 days for two years; subscription 9 is new.
    rows = [(100 + i, 1, 1, 2, None, f"{i}.00", 4, "ACTIVE", 240 * i) for i in range(73)]
    rows += [(99, 1, 1, 2, None, "0.50", 4, "ACTIVE", 240), (500, 9, 2, 5, None, "5.00", 1, "ACTIVE", 2), rows[3]]
    updates = feed(spark, rows)
    history = changes.subscription_history(t["subscriptions"], updates)
    states = sorted(history.where("subscription_id = 1").collect(), key=lambda r: r.version)
    assert [r.version for r in states] == list(range(1, 75))
    assert states[0].valid_from is None and states[-1].valid_to is None
    assert [r.valid_to for r in states[:-1]] == [r.valid_from for r in states[1:]]
    assert [r.monthly_cost for r in states[1:]] == [Decimal(i) for i in range(73)]
    new = history.where("subscription_id = 9").collect()
    assert [(r.version, r.valid_to) for r in new] == [(1, None)] and new[0].valid_from is not None
    current = history.where("valid_to is null").select(*t["subscriptions"].columns)
    assert sorted(current.collect(), key=str) == sorted(changes.upsert_subscriptions(t["subscriptions"], updates).collect(), key=str)
