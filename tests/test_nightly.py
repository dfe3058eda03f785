"""A nightly run stopped part way, run again, and given the same feeds once more."""

import pytest

from seatwise.operators import transitions
from seatwise.plans import audit, nightly
from seatwise.schemas import AUDIT_TABLES
from seatwise.sources.snapshots import SnapshotStore
from seatwise.sources.tables import read_table


def test_a_stopped_run_changes_nothing_and_a_repeated_feed_applies_once(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/sf0.001"
    store = SnapshotStore(spark, f"{scratch}/store")
    before = store.adopt(root, [n for n in AUDIT_TABLES if n != "usage_events"])
    feeds = [read_table(spark, root, n) for n in ("subscription_updates", "seat_removals", "usage_events")]

    with monkeypatch.context() as stopped:
        stopped.setattr(audit, "audit_run", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.nightly_run(store, *feeds, f"{scratch}/stopped")
    assert store.latest().version == before.version

    night = nightly.nightly_run(store, *feeds, f"{scratch}/first")
    assert night.counts["changed"] > 0 and night.counts["flagged"] > 0
    flagged = night.flagged.collect()

    # Someone approves everything; the same feeds must not bring old states back.
    writer = store.begin(night.snapshot)
    writer.write("subscriptions", transitions.reset_status(night.snapshot.table("subscriptions"), only_under_review=True))
    writer.commit(kind="reset")
    again = nightly.nightly_run(store, *[f.union(f) for f in feeds], f"{scratch}/second")
    assert again.counts["changed"] == again.counts["emptied"] == 0
    assert set(r.subscription_id for r in again.flagged.collect()) <= {r.subscription_id for r in flagged}
    for name in ("usage_events", "subscription_seats", "subscription_updates"):
        assert again.snapshot.table(name).count() == night.snapshot.table(name).count()
