"""The batch audit run: reports before flagging, idempotence, restart after a stop."""

import datetime as dt

from pyspark.sql import functions as F

from seatwise.operators import reports, transitions, usage
from seatwise.plans import audit, history
from seatwise.sources.snapshots import SnapshotStore
from tests import edge


def _store(spark, scratch, tables):
    store = SnapshotStore(spark, f"{scratch}/store")
    store.publish(tables, kind="test")
    return store


def test_audit_run_and_second_run(spark, scratch):
    t = edge.tables(spark)
    store = _store(spark, scratch, t)
    first = audit.audit_run(store, f"{scratch}/reports", edge.AS_OF, edge.DAYS)
    assert [r.subscription_id for r in first.flagged.collect()] == [1, 3, 6]
    assert first.changed == 2
    folder = first.run_folder
    # The reports were computed before flagging.
    assert spark.read.parquet(f"{folder}/category_overlaps").count() == 3
    summary = spark.read.parquet(f"{folder}/spend_summary").first()
    assert str(summary.flagged_monthly_spend) == "60.00"
    second = audit.audit_run(store, f"{scratch}/reports", edge.AS_OF, edge.DAYS)
    assert second.changed == 0
    assert second.flagged.collect() == first.flagged.collect()
    assert second.snapshot.version > first.snapshot.version


def test_restart_after_partial_attempt(spark, scratch):
    t = edge.tables(spark)
    store = _store(spark, scratch, t)
    base = store.latest()
    key = audit._run_key(base.version, edge.AS_OF, edge.DAYS)
    stopped = f"{scratch}/reports/{key}/attempt-stopped"
    # A stopped attempt: a report holding rows twice and an unpublished snapshot.
    idle = reports.idle_subscriptions(t["subscriptions"], t["tools"], t["subscription_seats"], t["usage_events"], edge.AS_OF, edge.DAYS)
    idle.unionAll(idle).write.parquet(f"{stopped}/idle_subscriptions")
    store.begin(base).write("subscriptions", t["subscriptions"].withColumn("status", F.lit("UNDER_REVIEW")))
    result = audit.audit_run(store, f"{scratch}/reports", edge.AS_OF, edge.DAYS)
    assert [r.subscription_id for r in result.flagged.collect()] == [1, 3, 6]
    assert result.run_folder != stopped
    assert spark.read.parquet(f"{result.run_folder}/idle_subscriptions").count() == 5
    again = audit.audit_run(store, f"{scratch}/reports", edge.AS_OF, edge.DAYS)
    assert again.changed == 0


def test_restart_after_snapshot_was_published(spark, scratch):
    t = edge.tables(spark)
    store = _store(spark, scratch, t)
    base = store.latest()
    key = audit._run_key(base.version, edge.AS_OF, edge.DAYS)
    # The attempt published its snapshot and stopped before recording the run.
    candidates = usage.review_candidates(t["subscription_seats"], t["usage_events"], edge.AS_OF, edge.DAYS)
    writer = store.begin(base)
    writer.write("subscriptions", transitions.flag_idle_subscriptions(t["subscriptions"], candidates))
    writer.commit(kind="audit", run=key, parent=base.version, as_of=edge.AS_OF.isoformat(), days=edge.DAYS)
    result = audit.audit_run(store, f"{scratch}/reports", edge.AS_OF, edge.DAYS)
    assert result.changed == 2
    assert [r.subscription_id for r in result.flagged.collect()] == [1, 3, 6]


def test_replay_equals_nightly_runs(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    from seatwise.sources.tables import read_tables

    t = read_tables(spark, root)
    start, end = dt.date(2026, 6, 20), dt.date(2026, 6, 30)
    got = {r.subscription_id: r.flagged_on for r in history.replay_flag_days(
        t["subscriptions"], t["subscription_seats"], t["usage_events"], start, end, 60).collect()}
    # Brute force: one flagging run per night on the previous night's result.
    snapshot = t["subscriptions"]
    expected = {}
    day = start
    while day <= end:
        known = t["usage_events"].where(F.col("event_date") <= F.lit(day))
        candidates = usage.review_candidates(t["subscription_seats"], known, day, 60)
        # The sample is tiny: keep each night's snapshot as plain rows.
        after = spark.createDataFrame(
            transitions.flag_idle_subscriptions(snapshot, candidates).collect(), snapshot.schema
        )
        for r in transitions.status_changes(snapshot, after).collect():
            expected[r.subscription_id] = day
        snapshot = after
        day += dt.timedelta(days=1)
    assert got == expected
