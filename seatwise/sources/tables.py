"""Typed scans of the audit tables.

A table store is a folder holding one Parquet dataset per table, named
`<table>.parquet` (a file or a folder of part files).  Every read applies the
declared schema, so column names and types never depend on inference and a
Parquet scan only reads the columns a plan uses.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.schemas import AUDIT_TABLES, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a store with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(
    spark: SparkSession, root: str, names: Iterable[str] = AUDIT_TABLES
) -> dict[str, DataFrame]:
    """Read several tables of a store; returns a name -> DataFrame mapping."""
    return {name: read_table(spark, root, name) for name in names}


def register_tables(tables: dict[str, DataFrame], as_of=None) -> None:
    """Register the tables and the two standard views for SQL.

    The views are `seat_last_used` (latest day of use of every seat) and
    `active_idle_subscriptions` (active subscriptions with seats unused for
    the last 60 days), built from the registered tables.
    """
    from seatwise.operators.reports import active_idle_subscriptions
    from seatwise.operators.usage import seat_last_used

    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    seat_last_used(tables["subscription_seats"], tables["usage_events"]).createOrReplaceTempView(
        "seat_last_used"
    )
    active_idle_subscriptions(
        tables["subscriptions"],
        tables["tools"],
        tables["subscription_seats"],
        tables["usage_events"],
        as_of=as_of,
    ).createOrReplaceTempView("active_idle_subscriptions")


def table_row_counts(tables: dict[str, DataFrame], order: Iterable[str]) -> DataFrame:
    """One row per table, in `order`: table_name and n_rows (stored rows, repeats included)."""
    parts = [
        tables[name].groupBy().agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), F.lit(i).alias("_order"), "n_rows")
        for i, name in enumerate(order)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("_order").select("table_name", "n_rows")


def read_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed scans of the six audit tables, registered for SQL with the two views.

    Returns the stored row count of each table, in load-independent order
    teams, users, tools, subscriptions, subscription_seats, usage_events.
    """
    tables = read_tables(spark, root)
    register_tables(tables)
    return table_row_counts(tables, AUDIT_TABLES)
