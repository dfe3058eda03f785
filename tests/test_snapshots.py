"""Snapshot store: a version is visible only once complete; appends write only new rows."""

from pyspark.sql import functions as F

from seatwise.sources.snapshots import SnapshotStore


def test_incomplete_version_is_never_read(spark, data_dir, scratch):
    store = SnapshotStore(spark, f"{scratch}/store")
    first = store.adopt(f"{data_dir}/sf0.001")
    writer = store.begin(first)
    writer.write("subscriptions", first.table("subscriptions").withColumn("status", F.lit("X")))
    assert store.latest().version == first.version
    assert store.latest().table("subscriptions").where("status = 'X'").count() == 0
    nxt = store.begin(first)
    assert nxt.version == writer.version + 1


def test_unchanged_tables_are_referenced(spark, data_dir, scratch):
    store = SnapshotStore(spark, f"{scratch}/store")
    first = store.adopt(f"{data_dir}/sf0.001")
    writer = store.begin(first)
    writer.write("subscriptions", first.table("subscriptions"))
    second = writer.commit(kind="test")
    assert second.locations["usage_events"] == first.locations["usage_events"]
    assert second.locations["subscriptions"] != first.locations["subscriptions"]
    assert store.open(first.version).table("subscriptions").count() == second.table("subscriptions").count()


def test_append_adds_rows_in_one_version(spark, data_dir, scratch):
    store = SnapshotStore(spark, f"{scratch}/store")
    first = store.adopt(f"{data_dir}/sf0.001")
    n = first.table("teams").count()
    writer = store.begin(first)
    writer.append("teams", first.table("teams"))
    second = writer.commit(kind="test")
    assert second.table("teams").count() == 2 * n
    assert store.open(first.version).table("teams").count() == n
