"""Appending a raw export to the audit store so that the store keeps every table rule.

Tables load parents first.  A row is refused for the first rule it breaks:

- `null`: a required column is null;
- `width`: a string is longer than its column allows;
- `orphan`: a reference names no loaded row, so refusing a parent refuses its children;
- `duplicate`: a row with a lower first column, or a stored one, has the same unique key.

Only the refused rows are written on the side; the others go from the export
straight into the store.  A new version of the store is published once all six
tables are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.columns import ACTIVE, text_key
from seatwise.operators.checks import KEYS, OPTIONAL, REFERENCES, WIDTHS
from seatwise.schemas import LOAD_ORDER, SCHEMAS
from seatwise.sources.snapshots import SnapshotStore

#: What columns that an export lacks are filled with. A null in the export stays null.
DEFAULTS = {
    "created_at": F.current_timestamp,
    "seats_purchased": lambda: F.lit(1),
    "status": lambda: F.lit(ACTIVE),
    "event_type": lambda: F.lit("LOGIN"),
}


def with_defaults(export: DataFrame, name: str) -> DataFrame:
    """The export with the declared columns and types of table `name`."""
    def column(field) -> Column:
        value = F.col(field.name) if field.name in export.columns else DEFAULTS.get(field.name, lambda: F.lit(None))()
        return value.cast(field.dataType).alias(field.name)

    return export.select(*[column(f) for f in SCHEMAS[name].fields])


def _unknown(rows: DataFrame, column: str, parents: DataFrame, key: str) -> DataFrame:
    """References without a parent row. Distinct values are joined, so a hot one is a single row."""
    values = rows.where(F.col(column).isNotNull()).select(column).distinct()
    return values.join(parents.select(F.col(key).alias(column)), column, "left_anti").withColumn(f"_no_{column}", F.lit(True))


def refusals(rows: DataFrame, name: str, stored: DataFrame | None, parents: dict[str, DataFrame]) -> DataFrame:
    """The rows of table `name` that break a rule, once each, with `rule`."""
    first = rows.columns[0]
    required = [c for c in rows.columns if c not in OPTIONAL.get(name, set())]
    references = [(column, parent, key) for child, column, parent, key in REFERENCES if child == name]
    judged = rows
    for column, parent, key in references:
        judged = judged.join(_unknown(rows, column, parents[parent], key), column, "left")
    any_of = lambda tests: reduce(lambda a, b: a | b, tests, F.lit(False))
    judged = judged.select(*rows.columns, F.when(any_of([F.col(c).isNull() for c in required]), "null")
        .when(any_of([F.coalesce(F.length(c) > width, F.lit(False)) for c, width in WIDTHS.get(name, {}).items()]), "width")
        .when(any_of([F.col(f"_no_{column}").isNotNull() for column, _, _ in references]), "orphan").alias("rule"))

    for table, columns, blind in KEYS:
        if table != name or columns == [first]:
            continue
        unique = [(text_key(c) if blind else F.col(c)).alias(f"_key{i}") for i, c in enumerate(columns)]
        holders = judged.where("rule is null").select(*unique, F.lit(1).alias("_new"), F.col(first).alias("_id"))
        if stored is not None:
            holders = holders.union(stored.select(*unique, F.lit(0), F.col(first)))
        # The first column is unique, so a key with very many rows does not meet in one task again.
        winners = holders.groupBy(*[f"_key{i}" for i in range(len(columns))]).agg(F.min(F.struct("_new", "_id")).alias("_w"))
        judged = judged.join(winners.select(F.col("_w._id").alias(first), F.lit(True).alias("_wins")), first, "left").select(
            *rows.columns, F.when(F.col("rule").isNull() & F.col("_wins").isNull(), "duplicate").otherwise(F.col("rule")).alias("rule"))
    return judged.where("rule is not null").dropDuplicates([first])


def load_clean_tables(store: SnapshotStore, export: dict[str, DataFrame], refused_path: str) -> DataFrame:
    """Append the export to the store; returns (table_name, key, rule) for every refused row.

    Rows equal in their first column are copies and count as one.  Rows already
    stored are left out, so loading the same export again adds nothing.  The refused
    rows are written below `refused_path`, a new folder, one table each.
    """
    spark = store.spark
    latest = store.latest()
    writer = store.begin(latest)
    loaded: dict[str, DataFrame] = {}
    refused = []
    for name in LOAD_ORDER:
        rows = with_defaults(export[name], name)
        first = rows.columns[0]
        stored = latest.table(name) if latest is not None and name in latest.locations else None
        if stored is not None:
            rows = rows.join(stored.select(first), first, "left_anti").select(*rows.columns)
        refusals(rows, name, stored, loaded).write.parquet(f"{refused_path}/{name}")
        bad = spark.read.parquet(f"{refused_path}/{name}")
        known = rows.where(F.col(first).isNotNull()).dropDuplicates([first])
        writer.append(name, known.join(bad.select(first), first, "left_anti"))
        loaded[name] = writer.written(name)
        refused.append(bad.select(F.lit(name).alias("table_name"), F.col(first).cast("string").alias("key"), "rule"))
    writer.commit(kind="clean_load")
    return reduce(DataFrame.unionByName, refused)
