"""Loading data sets into a snapshot store: guarded first load, full reload, checked append.

Each job publishes one new snapshot version whose manifest is written last, so
a load counts as done only once every table is written, and readers see the
old data set or the new one, never a mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seatwise.operators.changes import append_batch, batch_violations
from seatwise.schemas import AUDIT_TABLES, LOAD_ORDER
from seatwise.sources.snapshots import Snapshot, SnapshotStore


def _counts_frame(spark: SparkSession, counts: list[tuple[str, int]], column: str) -> DataFrame:
    return spark.createDataFrame(counts, f"table_name string, {column} bigint")


def load_if_empty(store: SnapshotStore, source: dict[str, DataFrame]) -> DataFrame:
    """Load a data set, parents first, unless the store's teams table has a row.

    Every source row is appended, repeated rows included.  An existing but empty
    teams table does not stop the load.  Returns (table_name, rows_loaded) in
    load order, all 0 when the load was skipped.
    """
    spark = store.spark
    latest = store.latest()
    if latest is not None and "teams" in latest.locations and not latest.table("teams").isEmpty():
        return _counts_frame(spark, [(name, 0) for name in LOAD_ORDER], "rows_loaded")
    writer = store.begin(latest)
    counts = []
    for name in LOAD_ORDER:
        path = writer.append(name, source[name])
        counts.append((name, spark.read.parquet(path).count()))
    writer.commit(kind="load")
    return _counts_frame(spark, counts, "rows_loaded")


def reload_tables(store: SnapshotStore, source: dict[str, DataFrame]) -> DataFrame:
    """Replace the six tables with a fresh data set; returns (table_name, n_rows) after it.

    Nothing older is kept.  Seats are replaced wholesale, which removes no seat
    one by one, so no subscription is flagged for losing its last seat.
    """
    spark = store.spark
    writer = store.begin(None)
    for name in LOAD_ORDER:
        writer.write(name, source[name])
    snapshot = writer.commit(kind="reload")
    counts = [(name, snapshot.table(name).count()) for name in AUDIT_TABLES]
    return _counts_frame(spark, counts, "n_rows")


@dataclass
class AppendResult:
    accepted: bool
    violations: DataFrame
    snapshot: Snapshot


def append_subscriptions(store: SnapshotStore, updates: DataFrame, violations_path: str) -> AppendResult:
    """Append the feed's new subscriptions with defaults, or refuse the whole batch.

    The batch is validated against the stored rows before anything is written;
    on any violation nothing is appended and the violations are written to
    `violations_path`.  An accepted batch is added in one step: a new snapshot
    version whose subscriptions are the old files plus one folder of new rows.
    """
    latest = store.latest()
    tables = latest.tables()
    subs = tables["subscriptions"]
    batch = append_batch(subs, updates)
    violations = batch_violations(batch, subs, tables["teams"], tables["tools"])
    violations.write.parquet(violations_path)
    found = store.spark.read.parquet(violations_path)
    if not found.isEmpty():
        return AppendResult(False, found, latest)
    writer = store.begin(latest)
    writer.append("subscriptions", batch)
    return AppendResult(True, found, writer.commit(kind="append"))
