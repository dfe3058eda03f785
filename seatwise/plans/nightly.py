"""One night's run: load what arrived, audit, flag, and publish everything as one state.

All steps work in a private store below the run's folder.  The audit store gets a
single new version at the very end, which refers to the tables written there.  A run
that stops before leaves the previous version current and whole, and the next run
starts over from it.

Each version also holds the changes and removals applied so far, so a feed that is
delivered again applies nothing a second time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.columns import DEFAULT_AS_OF, DEFAULT_DAYS
from seatwise.operators import changes, transitions
from seatwise.plans import audit
from seatwise.schemas import EVENT_COLUMNS, SCHEMAS
from seatwise.sources.ingest import quarantine_rules
from seatwise.sources.snapshots import Snapshot, SnapshotStore


@dataclass
class Night:
    """What a run did. Reports, quarantined events and emptied subscriptions are in its folder."""

    flagged: DataFrame
    snapshot: Snapshot
    counts: dict[str, int]  # changed, emptied and flagged subscriptions


def _held(base: Snapshot, name: str) -> DataFrame:
    """A table of the current version, without rows if it has none yet."""
    return base.table(name) if name in base.locations else base.spark.createDataFrame([], SCHEMAS[name])


def _unknown(feed: DataFrame, held: DataFrame, key: str) -> DataFrame:
    """Rows of the feed that are not held yet, once each."""
    return feed.dropDuplicates([key]).join(held.select(key), key, "left_anti").select(*feed.columns)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def nightly_run(
    store: SnapshotStore, updates: DataFrame, removals: DataFrame, events: DataFrame, folder: str,
    as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
) -> Night:
    """Apply the change feed, then the removals, load the usage, audit and flag.

    `folder` is a new folder for the run.  A change that arrives late is applied only if
    no later one of its subscription was.
    """
    base = store.latest()
    new_changes = _written(_unknown(updates, _held(base, "subscription_updates"), "change_id"), f"{folder}/new_changes")
    new_removals = _written(_unknown(removals, _held(base, "seat_removals"), "removal_id"), f"{folder}/new_removals")

    every_change = _held(base, "subscription_updates").unionByName(new_changes)
    latest = changes.latest_changes(every_change).join(new_changes.select("change_id"), "change_id", "left_semi")
    latest = _written(latest.select(*updates.columns), f"{folder}/applied_changes")
    subscriptions = _written(changes.upsert_subscriptions(base.table("subscriptions"), latest), f"{folder}/merged_subscriptions")
    removal = transitions.remove_seats(subscriptions, base.table("subscription_seats"), new_removals)
    emptied = _written(removal.emptied, f"{folder}/emptied_subscriptions")

    stage = SnapshotStore(store.spark, f"{folder}/stage")
    writer = stage.begin(base)
    writer.write("subscription_seats", removal.seats)
    writer.write("subscriptions", removal.subscriptions)
    new_events = _unknown(events, _held(base, "usage_events"), "event_id")
    checked = _written(
        quarantine_rules(new_events, events, writer.written("subscriptions"), base.table("users"), f"{folder}/ingest"), f"{folder}/checked_events")
    checked.where(F.size("rules") > 0).write.parquet(f"{folder}/quarantined_events")
    writer.append("usage_events", checked.where(F.size("rules") == 0).select(*EVENT_COLUMNS))
    writer.append("subscription_updates", new_changes)
    writer.append("seat_removals", new_removals)
    writer.commit(kind="loaded")

    audited = audit.audit_run(stage, f"{folder}/reports", as_of, days)
    counts = {"changed": latest.count(), "emptied": emptied.count(), "flagged": audited.changed}
    final = store.begin(base)
    for name, location in audited.snapshot.locations.items():
        final.keep(name, location)
    return Night(audited.flagged, final.commit(kind="night", folder=folder, **counts), counts)
