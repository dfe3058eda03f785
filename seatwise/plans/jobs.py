"""Runnable jobs: each takes a SparkSession and a table folder and returns a DataFrame.

The folder holds one Parquet dataset per table (`<table>.parquet`).  Jobs that
depend on an audit day or an idle threshold take `as_of` and `days`; those over a
period take `first` and `last`.  Jobs that write put their outputs in a fresh
folder below the session's shared checkpoint folder and return what they read
back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.functions.columns import DEFAULT_AS_OF, DEFAULT_DAYS
from seatwise.operators import (
    approx, changes, checks, consolidation, overlaps, people, renewals, reports, reviews, spells, transitions, usage,
)
from seatwise.plans import audit, history, idle_counts, nightly
from seatwise.schemas import AUDIT_TABLES, SUBSCRIPTION_COLUMNS, USAGE_EVENTS
from seatwise.sources import clean_load, ingest, layout, loading
from seatwise.sources.snapshots import SnapshotStore
from seatwise.sources.tables import read_table, read_tables, table_path
from seatwise.sources.workspace import fresh_folder


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def _store(spark: SparkSession, root: str, name: str) -> tuple[SnapshotStore, str]:
    """A new snapshot store whose first version references the input tables."""
    folder = fresh_folder(spark, name)
    store = SnapshotStore(spark, f"{folder}/store")
    store.adopt(root)
    return store, folder


# ---- usage --------------------------------------------------------------

def seat_last_used(spark: SparkSession, root: str) -> DataFrame:
    seats, events = _t(spark, root, "subscription_seats", "usage_events")
    return usage.seat_last_used(seats, events)


def seat_idle_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    seats, events = _t(spark, root, "subscription_seats", "usage_events")
    return usage.seat_idle_counts(seats, events, as_of, days)


def review_candidates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    seats, events = _t(spark, root, "subscription_seats", "usage_events")
    return usage.review_candidates(seats, events, as_of, days)


def unseated_usage(spark: SparkSession, root: str) -> DataFrame:
    events, seats = _t(spark, root, "usage_events", "subscription_seats")
    return usage.unseated_usage(events, seats)


def late_usage_corrections(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    seats, events = _t(spark, root, "subscription_seats", "usage_events")
    return usage.late_usage_corrections(seats, events, as_of, days)


def dedupe_usage_events(spark: SparkSession, root: str) -> DataFrame:
    """Compact the usage log to one row per event and write it as a new table."""
    (events,) = _t(spark, root, "usage_events")
    path = f"{fresh_folder(spark, 'dedupe_usage_events')}/usage_events.parquet"
    usage.dedupe_usage_events(events).write.parquet(path)
    return spark.read.schema(USAGE_EVENTS).parquet(path)


def daily_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Condense the usage log to one row per person, subscription and day, written as a table."""
    (events,) = _t(spark, root, "usage_events")
    path = f"{fresh_folder(spark, 'daily_usage_summary')}/daily_usage.parquet"
    usage.daily_usage_summary(events).write.parquet(path)
    return spark.read.parquet(path)


# ---- reports ------------------------------------------------------------

def _audit_inputs(spark, root):
    return _t(spark, root, "subscriptions", "tools", "subscription_seats", "usage_events")


def idle_subscriptions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    return reports.idle_subscriptions(*_audit_inputs(spark, root), as_of, days)


def active_idle_subscriptions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.active_idle_subscriptions(*_audit_inputs(spark, root), as_of)


def total_wasted_spend(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    return reports.total_wasted_spend(idle_subscriptions(spark, root, as_of, days))


def spend_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.spend_summary(read_table(spark, root, "subscriptions"))


def spend_by_team(spark: SparkSession, root: str) -> DataFrame:
    return reports.spend_by_team(read_table(spark, root, "subscriptions"))


def spend_by_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.spend_by_status(read_table(spark, root, "subscriptions"))


def flagged_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    subs, tools = _t(spark, root, "subscriptions", "tools")
    return reports.flagged_subscriptions(subs, tools)


def _idle_with_tool(spark, root, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS):
    subs, tools, seats, events = _audit_inputs(spark, root)
    counts = usage.seat_idle_counts(seats, events, as_of, days)
    return reports.idle_report_with_tool(counts, subs, tools), tools


def wasted_spend_by_team(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    return reports.wasted_spend_by_team(idle_subscriptions(spark, root, as_of, days))


def wasted_spend_by_tool(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    idle, tools = _idle_with_tool(spark, root, as_of, days)
    return reports.wasted_spend_by_tool(idle, tools)


def wasted_spend_by_category(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    idle, tools = _idle_with_tool(spark, root, as_of, days)
    return reports.wasted_spend_by_category(idle, tools)


def idle_seat_details(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    subs, tools, users, seats, events = _t(
        spark, root, "subscriptions", "tools", "users", "subscription_seats", "usage_events"
    )
    return reports.idle_seat_details(subs, tools, users, seats, events, as_of, days)


def seatless_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    subs, seats = _t(spark, root, "subscriptions", "subscription_seats")
    return reports.seatless_subscriptions(subs, seats)


def seat_assignment_gaps(spark: SparkSession, root: str) -> DataFrame:
    subs, seats = _t(spark, root, "subscriptions", "subscription_seats")
    return reports.seat_assignment_gaps(subs, seats)


def cross_team_seats(spark: SparkSession, root: str) -> DataFrame:
    seats, subs, users = _t(spark, root, "subscription_seats", "subscriptions", "users")
    return reports.cross_team_seats(seats, subs, users)


def team_chargeback(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_chargeback(*_t(spark, root, "subscriptions", "subscription_seats", "users"))


def renewals_due(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    subs, tools, seats, events = _audit_inputs(spark, root)
    idle = reports.idle_subscriptions(subs, tools, seats, events, as_of, days)
    return reports.renewals_due(subs, read_table(spark, root, "subscription_renewals"), tools, idle, as_of)


# ---- overlaps -----------------------------------------------------------

def category_overlaps(spark: SparkSession, root: str) -> DataFrame:
    subs, tools = _t(spark, root, "subscriptions", "tools")
    return overlaps.category_overlaps(subs, tools)


def cross_team_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return overlaps.cross_team_overlaps(*_t(spark, root, "subscriptions", "tools", "subscription_seats"))


def overlap_groups(spark: SparkSession, root: str) -> DataFrame:
    subs, tools = _t(spark, root, "subscriptions", "tools")
    return overlaps.overlap_groups(subs, tools)


def overlapping_idle_subscriptions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    subs, tools, seats, events = _audit_inputs(spark, root)
    idle = reports.idle_subscriptions(subs, tools, seats, events, as_of, days)
    return overlaps.overlapping_idle_subscriptions(subs, tools, idle)


def category_spellings(spark: SparkSession, root: str) -> DataFrame:
    return overlaps.category_spellings(read_table(spark, root, "tools"))


# ---- history ------------------------------------------------------------

def point_in_time_audit(spark: SparkSession, root: str, as_of="2026-03-31", days: int = DEFAULT_DAYS) -> DataFrame:
    return history.point_in_time_audit(*_audit_inputs(spark, root), as_of, days)


def monthly_waste_history(
    spark: SparkSession, root: str, first="2025-08-31", last="2026-06-30", days: int = DEFAULT_DAYS
) -> DataFrame:
    return history.monthly_waste_history(*_audit_inputs(spark, root), first, last, days)


def idle_threshold_sweep(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return history.idle_threshold_sweep(*_audit_inputs(spark, root), as_of, (30, 60, 90, 180))


# ---- approximate --------------------------------------------------------

def approx_active_users_by_tool(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    events, subs, tools = _t(spark, root, "usage_events", "subscriptions", "tools")
    return approx.approx_active_users_by_tool(events, subs, tools, as_of, days)


def approx_idle_days_quantiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    seats, events, subs, tools = _t(spark, root, "subscription_seats", "usage_events", "subscriptions", "tools")
    return approx.approx_idle_days_quantiles(seats, events, subs, tools, as_of)


# ---- integrity ----------------------------------------------------------

def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_keys(read_tables(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return checks.orphan_rows(read_tables(spark, root))


def invalid_values(spark: SparkSession, root: str) -> DataFrame:
    return checks.invalid_values(read_tables(spark, root))


def integrity_summary(spark: SparkSession, root: str) -> DataFrame:
    return checks.integrity_summary(read_tables(spark, root))


# ---- state changes ------------------------------------------------------

def flag_dry_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    subs, seats, events = _t(spark, root, "subscriptions", "subscription_seats", "usage_events")
    return transitions.flag_dry_run(subs, usage.review_candidates(seats, events, as_of, days))


def flag_idle_subscriptions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Flag into a new snapshot; the changed rows are written beside it."""
    store, folder = _store(spark, root, "flag_idle_subscriptions")
    base = store.latest()
    subs, seats, events = base.table("subscriptions"), base.table("subscription_seats"), base.table("usage_events")
    candidates = usage.review_candidates(seats, events, as_of, days)
    transitions.flag_dry_run(subs, candidates).write.parquet(f"{folder}/changed")
    changed = spark.read.parquet(f"{folder}/changed")  # the log is not read again
    writer = store.begin(base)
    writer.write("subscriptions", transitions.flag_idle_subscriptions(subs, changed))
    snapshot = writer.commit(kind="flag", changed=changed.count())
    return snapshot.table("subscriptions")


def audit_status_changes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    subs, seats, events = _t(spark, root, "subscriptions", "subscription_seats", "usage_events")
    after = transitions.flag_idle_subscriptions(subs, usage.review_candidates(seats, events, as_of, days))
    return transitions.status_changes(subs, after)


def reset_status(spark: SparkSession, root: str) -> DataFrame:
    store, _ = _store(spark, root, "reset_status")
    base = store.latest()
    writer = store.begin(base)
    writer.write("subscriptions", transitions.reset_status(base.table("subscriptions"), only_under_review=False))
    return writer.commit(kind="reset").table("subscriptions")


def remove_seats(spark: SparkSession, root: str) -> DataFrame:
    store, folder = _store(spark, root, "remove_seats")
    base = store.latest()
    (removals,) = _t(spark, root, "seat_removals")
    result = transitions.remove_seats(base.table("subscriptions"), base.table("subscription_seats"), removals)
    writer = store.begin(base)
    writer.write("subscription_seats", result.seats)
    writer.write("subscriptions", result.subscriptions)
    result.emptied.write.parquet(f"{folder}/emptied_subscriptions")
    return writer.commit(kind="remove_seats").table("subscriptions")


def upsert_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    store, _ = _store(spark, root, "upsert_subscriptions")
    base = store.latest()
    (updates,) = _t(spark, root, "subscription_updates")
    writer = store.begin(base)
    writer.write("subscriptions", changes.upsert_subscriptions(base.table("subscriptions"), updates))
    return writer.commit(kind="upsert").table("subscriptions")


def subscription_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of every subscription as a table."""
    subs, updates = _t(spark, root, "subscriptions", "subscription_updates")
    path = f"{fresh_folder(spark, 'subscription_history')}/subscription_history.parquet"
    changes.subscription_history(subs, updates).write.parquet(path)
    return spark.read.parquet(path)


def merge_duplicate_people(spark: SparkSession, root: str) -> DataFrame:
    """Merge accounts of one e-mail address into a new snapshot; returns the last use of its seats."""
    store, folder = _store(spark, root, "merge_duplicate_people")
    base = store.latest()
    people.repeated_accounts(base.table("users")).write.parquet(f"{folder}/merged_accounts")
    repeated = spark.read.parquet(f"{folder}/merged_accounts")
    writer = store.begin(base)
    writer.write("users", people.without_repeated_accounts(base.table("users"), repeated))
    for name in ("subscription_seats", "usage_events"):
        writer.write(name, people.repointed(base.table(name), repeated))
    merged = writer.commit(kind="merge_people")
    return usage.seat_last_used(merged.table("subscription_seats"), merged.table("usage_events"))


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    store, folder = _store(spark, root, "append_rows")
    (updates,) = _t(spark, root, "subscription_updates")
    result = loading.append_subscriptions(store, updates, f"{folder}/violations")
    return result.snapshot.table("subscriptions").select(*SUBSCRIPTION_COLUMNS)


def assign_keys(spark: SparkSession, root: str) -> DataFrame:
    subs, updates = _t(spark, root, "subscriptions", "subscription_updates")
    return changes.assign_keys(subs, updates)


def provision_seats(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    subs, updates, users = _t(spark, root, "subscriptions", "subscription_updates", "users")
    folder = fresh_folder(spark, "provision_seats")
    result = changes.provision_seats(subs, updates, users, as_of)
    result.seats.write.parquet(f"{folder}/subscription_seats.parquet")
    result.subscriptions.write.parquet(f"{folder}/subscriptions.parquet")
    return spark.read.parquet(f"{folder}/subscription_seats.parquet")


# ---- whole runs ---------------------------------------------------------

def audit_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    store, folder = _store(spark, root, "audit_run")
    return audit.audit_run(store, f"{folder}/reports", as_of, days).flagged


def audit_replay(
    spark: SparkSession, root: str, first="2026-06-01", last="2026-06-30", days: int = DEFAULT_DAYS
) -> DataFrame:
    store, folder = _store(spark, root, "audit_replay")
    return audit.audit_replay(store, f"{folder}/status_history", first, last, days).flagged_on


def nightly_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """A whole night on a store that holds no usage yet: changes, removals, usage, audit, flagging."""
    folder = fresh_folder(spark, "nightly_run")
    store = SnapshotStore(spark, f"{folder}/store")
    store.adopt(root, [name for name in AUDIT_TABLES if name != "usage_events"])
    feeds = _t(spark, root, "subscription_updates", "seat_removals", "usage_events")
    return nightly.nightly_run(store, *feeds, f"{folder}/run", as_of, days).flagged


# ---- loading ------------------------------------------------------------

def load_if_empty(spark: SparkSession, root: str) -> DataFrame:
    """Load the tables into a new, empty store; a second load would be skipped."""
    store = SnapshotStore(spark, f"{fresh_folder(spark, 'load_if_empty')}/store")
    return loading.load_if_empty(store, read_tables(spark, root))


def load_clean_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the tables into a new store that keeps every table rule; returns the refused rows."""
    folder = fresh_folder(spark, "load_clean_tables")
    export = {name: spark.read.parquet(table_path(root, name)) for name in AUDIT_TABLES}
    return clean_load.load_clean_tables(SnapshotStore(spark, f"{folder}/store"), export, f"{folder}/refused")


def ingest_usage_events(spark: SparkSession, root: str) -> DataFrame:
    subs, users = _t(spark, root, "subscriptions", "users")
    folder = fresh_folder(spark, "ingest_usage_events")
    result = ingest.ingest_usage_events(
        spark, table_path(root, "usage_events"), subs, users,
        f"{folder}/usage_events",
    )
    return result.accepted


def cluster_events(spark: SparkSession, root: str) -> DataFrame:
    (events,) = _t(spark, root, "usage_events")
    folder = fresh_folder(spark, "cluster_events")
    name = "usage_events_by_seat_" + folder.rsplit("-", 1)[-1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return layout.cluster_events(events, f"{folder}/usage_events", buckets, table_name=name)



# ---- further audit views --------------------------------------------------

def dormant_users(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    users, subs, seats, events = _t(spark, root, "users", "subscriptions", "subscription_seats", "usage_events")
    return reports.dormant_users(users, subs, seats, events, as_of, days)


def duplicate_tool_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    subs, tools = _t(spark, root, "subscriptions", "tools")
    return overlaps.duplicate_tool_subscriptions(subs, tools)


def delivery_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    (events,) = _t(spark, root, "usage_events")
    return usage.delivery_lag_profile(events, spark.conf.get("spark.sql.session.timeZone"))


def seat_reclaim_plan(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    return reports.seat_reclaim_plan(*_audit_inputs(spark, root), as_of, days)


def seat_utilisation_history(
    spark: SparkSession, root: str, first="2025-08-31", last="2026-06-30", days: int = DEFAULT_DAYS
) -> DataFrame:
    seats, events = _t(spark, root, "subscription_seats", "usage_events")
    return history.seat_utilisation_history(seats, events, first, last, days)


# ---- spells of use --------------------------------------------------------

def usage_spells(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    return spells.usage_spells(*_t(spark, root, "subscription_seats", "usage_events"), as_of, days)


def idle_alarms(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    return spells.idle_alarms(*_t(spark, root, "subscription_seats", "usage_events"), as_of, days)


def seat_survival_by_tool(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    return spells.seat_survival_by_tool(*_audit_inputs(spark, root), as_of, days)


def accrued_waste(
    spark: SparkSession, root: str, first="2025-09-01", last="2026-06-30", days: int = DEFAULT_DAYS
) -> DataFrame:
    tables = _t(spark, root, "subscriptions", "subscription_updates", "subscription_seats", "usage_events")
    return spells.accrued_waste(*tables, first, last, days)


# ---- plans and follow-ups -------------------------------------------------

def renewal_cash_plan(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS, first_month="2026-07-01"
) -> DataFrame:
    """Charges of the next twelve months; single charges and subscriptions left out are written beside the plan."""
    subs, tools, seats, events = _audit_inputs(spark, root)
    folder = fresh_folder(spark, "renewal_cash_plan")
    renewing = renewals.renewing(subs, *_t(spark, root, "subscription_renewals", "subscription_terms"))
    renewing.where("renewal_date is null or months is null").write.parquet(f"{folder}/without_date_or_term")
    idle = reports.idle_subscriptions(subs, tools, seats, events, as_of, days)
    renewals.renewal_charges(renewing, idle, first_month).write.parquet(f"{folder}/charges")
    return renewals.renewal_cash_plan(spark.read.parquet(f"{folder}/charges"))


def review_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_outcomes(subscription_history(spark, root))


def tool_consolidation(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    return consolidation.tool_consolidation(*_audit_inputs(spark, root), fresh_folder(spark, "tool_consolidation"), as_of, days)


def refresh_idle_counts(
    spark: SparkSession, root: str, previous="2026-06-23", as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Idle counts of two days, the second refreshed from the first one's stored state."""
    tables = _t(spark, root, "subscription_seats", "usage_events", "seat_removals")
    state = fresh_folder(spark, "refresh_idle_counts")
    before = idle_counts.refresh_idle_counts(*tables, state, previous, days).withColumnsRenamed(
        {"total_seats": "total_seats_before", "idle_seats": "idle_seats_before"})
    after = idle_counts.refresh_idle_counts(*tables, state, as_of, days)
    return before.join(after, "subscription_id", "full").na.fill(0).select(
        "subscription_id", "total_seats_before", "idle_seats_before", "total_seats", "idle_seats")
