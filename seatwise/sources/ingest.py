"""Ingest of raw usage event files into the event table.

Raw files are read with the declared schema.  Copies of an event (same
event_id) are kept once, also across runs: events already stored are left out.
Rows that break a table rule are quarantined with the rules they break.

The table is a folder of batches.  A batch is written in one job, partitioned by
outcome and event_date, and becomes visible when its name is published, which is
one atomic step.  Readers never see part of a batch, and a run that stopped
before publishing can simply be run again.

Compaction merges the days that new batches touched and writes a summary: the
folders that hold each day now, and the batches they stand for.  A reader takes one
summary and the batches it does not stand for, so a summary switches readers in one
step, whichever of several they see.  Nothing that was published is changed or removed,
so earlier readers go on undisturbed; what no summary refers to any more can be
expired by the storage's own retention rules.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.operators.usage import dedupe_usage_events
from seatwise.schemas import EVENT_COLUMNS, USAGE_EVENTS
from seatwise.sources import files

STORED_EVENTS = T.StructType([*USAGE_EVENTS.fields, T.StructField("rules", T.ArrayType(T.StringType())),
                              T.StructField("accepted", T.BooleanType())])

_NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for null


def _written(df: DataFrame, path: str) -> DataFrame:
    """The rows, written and read back: Spark then knows their size and broadcasts them if they are few."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _unknown(events: DataFrame, parents: DataFrame, key: str, path: str) -> DataFrame:
    """The values of `key` that no parent row has. Only distinct values are joined, so hot ones are single rows."""
    values = events.where(F.col(key).isNotNull()).select(key).distinct()
    return _written(values.join(parents.select(key), key, "left_anti"), path).withColumn(f"_no_{key}", F.lit(True))


def quarantine_rules(events: DataFrame, raw: DataFrame, subscriptions: DataFrame, users: DataFrame, work: str) -> DataFrame:
    """The events with `rules`: the table rules each breaks (empty when accepted). `work` is a new folder.

    `raw` holds the rows that the events were chosen from.  Their keys include all keys of the events, and
    reading them there saves choosing the events once more for each key.
    """
    no_subscription = _unknown(raw, subscriptions, "subscription_id", f"{work}/subscriptions")
    no_user = _unknown(raw, users, "user_id", f"{work}/users")
    checked = events.join(no_subscription, "subscription_id", "left").join(no_user, "user_id", "left")
    rules = F.filter(
        F.array(
            F.when(F.col("user_id").isNull(), F.lit("null:user_id")),
            F.when(F.col("event_type").isNull(), F.lit("null:event_type")),
            F.when(F.length("event_type") > 20, F.lit("width:event_type")),
            F.when(F.col("_no_subscription_id") | F.col("subscription_id").isNull(), F.lit("subscription_id->subscriptions")),
            F.when(F.col("_no_user_id"), F.lit("user_id->users")),
        ),
        lambda r: r.isNotNull(),
    )
    return checked.select(*EVENT_COLUMNS, rules.alias("rules"))


@dataclass(frozen=True)
class _Published:
    """What readers see: single batches, and day folders of merged ones."""

    batches: list[str]
    merged: list[str]  # day folders, below the table's folder
    replaced: list[str]  # batches that these stand for
    summaries: int


def _published(spark: SparkSession, table_path: str) -> _Published:
    # Summaries first: a batch published in between is then read on its own.
    summaries = [n for n in files.list_names(spark, f"{table_path}/_merged") if files.is_committed(spark, f"{table_path}/_merged/{n}")]
    names = files.list_names(spark, f"{table_path}/_published")
    if not summaries:
        return _Published(names, [], [], 0)
    record = json.loads(spark.read.text(f"{table_path}/_merged/{summaries[-1]}").first()[0])
    replaced = set(record["replaced"])
    return _Published([n for n in names if n not in replaced], record["merged"], record["replaced"], int(summaries[-1].split("-")[0]))


def _read(spark: SparkSession, table_path: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STORED_EVENTS)
    return spark.read.schema(STORED_EVENTS).option("basePath", table_path).parquet(*[f"{table_path}/{f}" for f in folders])


def _read_batches(spark: SparkSession, table_path: str) -> DataFrame:
    """All published rows, accepted or not; no rows if nothing was published."""
    published = _published(spark, table_path)
    return _read(spark, table_path, [f"batch={n}" for n in published.batches] + published.merged)


def _day_folders(spark: SparkSession, table_path: str, batch: str) -> list[str]:
    """accepted=.../event_date=... folders of a batch."""
    outcomes = [n for n in files.list_names(spark, f"{table_path}/{batch}") if n.startswith("accepted=")]
    return [f"{o}/{day}" for o in outcomes for day in files.list_names(spark, f"{table_path}/{batch}/{o}") if day.startswith("event_date=")]


def _read_days(spark: SparkSession, table_path: str, days: list[date | None]) -> DataFrame:
    """Published rows of some days. Folders of other days are not opened, however many there are."""
    published = _published(spark, table_path)
    names = {f"event_date={_NO_DAY if day is None else day.isoformat()}" for day in days}
    folders = published.merged + [f"batch={n}/{day}" for n in published.batches for day in _day_folders(spark, table_path, f"batch={n}")]
    return _read(spark, table_path, [f for f in folders if f.rsplit("/", 1)[1] in names])


def _write_stored(rows: DataFrame, path: str) -> None:
    # Few files a day, large days split.
    rows.hint("rebalance", "accepted", "event_date").write.partitionBy("accepted", "event_date").parquet(path)


@dataclass(frozen=True)
class Compaction:
    batches: int  # merged by this run
    files_before: int  # that readers open
    files_after: int


def compact_event_table(spark: SparkSession, table_path: str) -> Compaction:
    """Merge the batches published since the last compaction into the days they touch.

    Other days stay as they are, so the work depends on the new batches and their days.
    Safe to run at any time, also while batches are being published: readers see the
    same rows before, during and after it, and a run that stops part way changes nothing.
    """
    published = _published(spark, table_path)
    stored = _read(spark, table_path, [f"batch={n}" for n in published.batches] + published.merged)
    before = len(stored.inputFiles())
    if not published.batches:
        return Compaction(0, before, before)
    batches = [f"batch={n}" for n in published.batches]
    touched = {day for batch in batches for day in _day_folders(spark, table_path, batch)}
    again = [f for f in published.merged if f.split("/", 1)[1] in touched]
    target = f"batch={uuid.uuid4().hex}"
    if len(again) < len(published.merged):
        stored = _read(spark, table_path, batches + again)
    _write_stored(stored, f"{table_path}/{target}")
    record = {
        "merged": sorted({*published.merged} - {*again}) + [f"{target}/{day}" for day in _day_folders(spark, table_path, target)],
        "replaced": published.replaced + published.batches,
    }
    summary = spark.createDataFrame([(json.dumps(record),)], "record string").coalesce(1)
    summary.write.text(f"{table_path}/_merged/{published.summaries + 1:08d}-{uuid.uuid4().hex[:12]}")
    return Compaction(len(batches), before, len(_read_batches(spark, table_path).inputFiles()))


def append_new_events(batch: DataFrame, subscriptions: DataFrame, users: DataFrame, table_path: str) -> None:
    """Classify a batch of raw events and append the ones not stored yet."""
    spark = batch.sparkSession
    name = uuid.uuid4().hex
    work = f"{table_path}/_work/{name}"
    events = dedupe_usage_events(batch.select(*EVENT_COLUMNS))
    if files.exists(spark, f"{table_path}/_published"):
        # Copies share their day, so only the batch's days (bounded by the calendar) are read, and
        # of their ids only those that the batch repeats are kept.
        stored = _read_days(spark, table_path, [r[0] for r in batch.select("event_date").distinct().collect()])
        repeated = stored.select("event_id").join(batch.select("event_id"), "event_id", "left_semi")
        events = events.join(_written(repeated, f"{work}/repeated"), "event_id", "left_anti")
    path = f"{table_path}/batch={name}"
    _write_stored(quarantine_rules(events, batch, subscriptions, users, work).withColumn("accepted", F.size("rules") == 0), path)
    if any(entry.startswith("accepted=") for entry in files.list_names(spark, path)):  # else nothing was new
        files.create_empty(spark, f"{table_path}/_published/{name}")


def _accepted(stored: DataFrame) -> DataFrame:
    return stored.where("accepted").select(*EVENT_COLUMNS)


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The accepted events."""
    return _accepted(_read_batches(spark, table_path))


def _rejected(stored: DataFrame) -> DataFrame:
    return stored.where("not accepted").select(*EVENT_COLUMNS, "rules")


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """The rejected events with the rules they break."""
    return _rejected(_read_batches(spark, table_path))


@dataclass
class IngestResult:
    accepted: DataFrame
    quarantined: DataFrame


def ingest_usage_events(
    spark: SparkSession, raw_path: str, subscriptions: DataFrame, users: DataFrame, table_path: str
) -> IngestResult:
    """Load raw usage event files (typed read, no inference) into the event table."""
    raw = spark.read.schema(USAGE_EVENTS).parquet(raw_path)
    append_new_events(raw, subscriptions, users, table_path)
    stored = _read_batches(spark, table_path)  # its many folders are listed once
    return IngestResult(_accepted(stored), _rejected(stored))
