"""The batch audit run and the nightly replay, over a snapshot store.

An audit run reads one complete snapshot, writes the spend summary, the idle
report, the total waste and the category overlaps computed on it, flags the
active subscriptions with at least half of their seats idle into a new
snapshot version, and writes the flagged list read back from that version.

Restarts: the outputs of a run live in a folder named after the input version
and the parameters, one sub-folder per attempt.  An attempt's completion
record, written last, marks its outputs as the run's; a restarted run starts a
fresh attempt and ignores whatever a stopped attempt left, so no report holds
rows twice and nothing is deleted.  The new snapshot only becomes visible when
its manifest is written; a version left without one is never read.  A run
finished earlier is recognised by its completion record and not repeated, and
a stopped run whose new snapshot was already published resumes from that
snapshot's parent, so flagging is always applied to the original input.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.columns import DEFAULT_AS_OF, DEFAULT_DAYS, UNDER_REVIEW, as_date
from seatwise.operators import overlaps, reports, transitions, usage
from seatwise.plans.history import replay_flag_days
from seatwise.sources import files
from seatwise.sources.snapshots import Snapshot, SnapshotStore

REPORTS = ("spend_summary", "idle_subscriptions", "total_wasted_spend", "category_overlaps")


@dataclass
class AuditResult:
    flagged: DataFrame
    changed: int
    snapshot: Snapshot
    run_folder: str


def _run_key(version: int, as_of, days: int) -> str:
    return f"from-v{version:08d}-asof-{as_date(as_of).isoformat()}-days-{int(days)}"


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _done_record(spark: SparkSession, run_root: str) -> dict | None:
    """The completion record of a finished attempt of the run, if any."""
    for name in files.list_names(spark, run_root):
        path = f"{run_root}/{name}/_done"
        if name.startswith("attempt-") and files.is_committed(spark, path):
            return json.loads(spark.read.text(path).first()[0])
    return None


def _base_snapshot(store: SnapshotStore, reports_root: str, as_of, days: int) -> Snapshot:
    latest = store.latest()
    if latest is None:
        raise FileNotFoundError(f"no complete snapshot in {store.root}")
    meta = latest.meta or {}
    if meta.get("kind") == "audit" and meta.get("as_of") == as_date(as_of).isoformat() and int(
        meta.get("days", -1)
    ) == int(days):
        if _done_record(store.spark, f"{reports_root.rstrip('/')}/{meta['run']}") is None:
            # The previous attempt published its snapshot but stopped before
            # finishing: resume it on its own input.
            return store.open(int(meta["parent"]))
    return latest


def audit_run(
    store: SnapshotStore,
    reports_root: str,
    as_of=DEFAULT_AS_OF,
    days: int = DEFAULT_DAYS,
) -> AuditResult:
    """Run the full batch audit on the latest complete snapshot of `store`."""
    spark = store.spark
    as_of = as_date(as_of)
    base = _base_snapshot(store, reports_root, as_of, days)
    key = _run_key(base.version, as_of, days)
    run_root = f"{reports_root.rstrip('/')}/{key}"
    record = _done_record(spark, run_root)
    if record is not None:
        snapshot = store.open(record["snapshot"])
        folder = record["folder"]
        flagged = spark.read.parquet(f"{folder}/flagged_subscriptions")
        return AuditResult(
            flagged.orderBy(F.desc("monthly_cost"), "subscription_id"), record["changed"], snapshot, folder
        )
    folder = f"{run_root}/attempt-{uuid.uuid4().hex[:12]}"

    t = base.tables()
    subs, tools, seats, events = (
        t["subscriptions"], t["tools"], t["subscription_seats"], t["usage_events"]
    )
    # Idle counts are shared by the idle report and flagging: write them once.
    counts = _write(usage.seat_idle_counts(seats, events, as_of, days), f"{folder}/seat_idle_counts")
    idle = _write(
        reports.idle_subscriptions(subs, tools, seats, events, as_of, days, counts=counts),
        f"{folder}/idle_subscriptions",
    )
    _write(reports.spend_summary(subs), f"{folder}/spend_summary")
    _write(reports.total_wasted_spend(idle), f"{folder}/total_wasted_spend")
    _write(overlaps.category_overlaps(subs, tools), f"{folder}/category_overlaps")

    snapshot = _published_for(store, key)
    if snapshot is None:
        candidates = usage.review_candidates(seats, events, counts=counts)
        writer = store.begin(base)
        writer.write("subscriptions", transitions.flag_idle_subscriptions(subs, candidates))
        snapshot = writer.commit(
            kind="audit", run=key, parent=base.version, as_of=as_of.isoformat(), days=int(days)
        )
    new_subs = snapshot.table("subscriptions")
    changed = _write(transitions.status_changes(subs, new_subs), f"{folder}/status_changes")
    flagged = _write(
        reports.flagged_subscriptions(new_subs, snapshot.table("tools")), f"{folder}/flagged_subscriptions"
    )
    n_changed = changed.count()
    record = {"snapshot": snapshot.version, "changed": n_changed, "folder": folder}
    spark.createDataFrame([(json.dumps(record),)], "record string").coalesce(1).write.text(f"{folder}/_done")
    return AuditResult(flagged.orderBy(F.desc("monthly_cost"), "subscription_id"), n_changed, snapshot, folder)


def _published_for(store: SnapshotStore, key: str) -> Snapshot | None:
    """The snapshot an earlier attempt of this run published, if any.

    With a single writer, such a snapshot can only be the latest version.
    """
    latest = store.latest()
    if latest is not None and (latest.meta or {}).get("run") == key:
        return latest
    return None


@dataclass
class ReplayResult:
    flagged_on: DataFrame
    snapshot: Snapshot


def audit_replay(
    store: SnapshotStore,
    history_path: str,
    start,
    end,
    days: int = DEFAULT_DAYS,
) -> ReplayResult:
    """Replay one nightly flagging run per day from `start` to `end`.

    Writes the final snapshot and one status history row per change
    (subscription_id, old_status, new_status, changed_on), and returns
    (subscription_id, flagged_on).
    """
    base = store.latest()
    t = base.tables()
    subs = t["subscriptions"]
    flagged_on = replay_flag_days(subs, t["subscription_seats"], t["usage_events"], start, end, days)
    history = subs.join(flagged_on, "subscription_id").select(
        "subscription_id",
        F.col("status").alias("old_status"),
        F.lit(UNDER_REVIEW).alias("new_status"),
        F.col("flagged_on").alias("changed_on"),
    )
    history.write.parquet(history_path)
    written = store.spark.read.parquet(history_path)
    final = transitions.flag_idle_subscriptions(subs, written.select("subscription_id"))
    writer = store.begin(base)
    writer.write("subscriptions", final)
    snapshot = writer.commit(kind="replay", start=str(as_date(start)), end=str(as_date(end)), days=int(days))
    return ReplayResult(
        written.select("subscription_id", F.col("changed_on").alias("flagged_on")), snapshot
    )
