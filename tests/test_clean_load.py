"""A checked load keeps every table rule, says what it refused and can be repeated."""

import datetime as dt

from pyspark.sql import functions as F

from seatwise.operators import checks
from seatwise.schemas import SCHEMAS
from seatwise.sources.clean_load import load_clean_tables
from seatwise.sources.snapshots import SnapshotStore
from seatwise.sources.tables import read_tables
from tests import edge


def test_store_keeps_every_rule_and_a_second_load_adds_nothing(spark, data_dir, scratch):
    export = read_tables(spark, f"{data_dir}/odd")
    store = SnapshotStore(spark, f"{scratch}/store")
    refused = load_clean_tables(store, export, f"{scratch}/refused")
    stored = store.latest().tables()
    for check in (checks.duplicate_keys, checks.orphan_rows, checks.invalid_values):
        assert check(stored).isEmpty()
    sizes = {name: df.count() for name, df in stored.items()}
    per_table = {r[0]: r[1] for r in refused.groupBy("table_name").count().collect()}
    for name, df in export.items():
        assert sizes[name] + per_table.get(name, 0) == df.select(df.columns[0]).distinct().count()
    again = load_clean_tables(store, export, f"{scratch}/refused_again")
    assert sorted(again.collect()) == sorted(refused.collect())
    assert {name: df.count() for name, df in store.latest().tables().items()} == sizes


def test_refused_rows_and_defaults(spark, scratch):
    t = edge.tables(spark)
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up faults: a team without a name, whose only user is refused with it and whose seat follows.
    t["teams"] = t["teams"].unionByName(spark.createDataFrame([(3, None, ts)], SCHEMAS["teams"]))
    more = [(7, 3, "User 7", "user7@example.com", ts), (8, 1, "User 8", "USER1@example.com", ts), (9, 1, "x" * 151, "user9@example.com", ts)]
    t["users"] = t["users"].unionByName(spark.createDataFrame(more, SCHEMAS["users"])).drop("created_at")
    t["subscription_seats"] = t["subscription_seats"].unionByName(
        spark.createDataFrame([(15, 1, 7, edge.AS_OF), (16, 1, 1, edge.AS_OF)], SCHEMAS["subscription_seats"]))
    t["subscriptions"] = t["subscriptions"].drop("status", "seats_purchased")
    t["usage_events"] = t["usage_events"].withColumn("event_type", F.when(F.col("event_id") > 1, F.col("event_type")))
    store = SnapshotStore(spark, f"{scratch}/store")
    refused = load_clean_tables(store, t, f"{scratch}/refused")
    assert sorted(tuple(r) for r in refused.collect()) == [
        ("subscription_seats", "15", "orphan"), ("subscription_seats", "16", "duplicate"), ("teams", "3", "null"),
        ("usage_events", "1", "null"), ("users", "7", "orphan"), ("users", "8", "duplicate"), ("users", "9", "width"),
    ]
    tables = store.latest().tables()
    assert {(r.status, r.seats_purchased) for r in tables["subscriptions"].collect()} == {("ACTIVE", 1)}
    assert tables["users"].where("created_at is null").isEmpty()
