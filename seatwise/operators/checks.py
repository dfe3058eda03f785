"""Integrity checks of the audit tables.

Parquet accepts duplicate keys, dangling references and nulls, so the table
rules are checked by jobs.  Each check returns rows
(table_name, rule, key, n_rows): the rule broken, the key value as text and the
number of rows holding it, repeated rows included.  Clean input gives no rows.
Child tables are aggregated per reference value before the anti-join with the
parent, so a heavily referenced value (a company-wide subscription, an
integration account) is one row in the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.columns import text_key

# Primary and unique keys: (table, key columns, compare ignoring case and accents).
KEYS = [
    ("teams", ["team_id"], False),
    ("users", ["user_id"], False),
    ("users", ["email"], True),
    ("tools", ["tool_id"], False),
    ("tools", ["tool_name"], True),
    ("subscriptions", ["subscription_id"], False),
    ("subscriptions", ["team_id", "tool_id"], False),
    ("subscription_seats", ["seat_id"], False),
    ("subscription_seats", ["subscription_id", "user_id"], False),
    ("usage_events", ["event_id"], False),
]

# References: (child table, column, parent table, parent key).
REFERENCES = [
    ("users", "team_id", "teams", "team_id"),
    ("subscriptions", "team_id", "teams", "team_id"),
    ("subscriptions", "tool_id", "tools", "tool_id"),
    ("subscription_seats", "subscription_id", "subscriptions", "subscription_id"),
    ("subscription_seats", "user_id", "users", "user_id"),
    ("usage_events", "subscription_id", "subscriptions", "subscription_id"),
    ("usage_events", "user_id", "users", "user_id"),
]

# Columns that may be null; every other column is required.
OPTIONAL = {
    "teams": {"created_at"},
    "users": {"created_at"},
    "tools": {"vendor"},
    "subscriptions": {"plan_name"},
}

# Declared widths of string columns, in characters.
WIDTHS = {
    "teams": {"team_name": 100},
    "users": {"full_name": 150, "email": 150},
    "tools": {"tool_name": 150, "vendor": 150, "category": 80},
    "subscriptions": {"plan_name": 100, "status": 20},
    "usage_events": {"event_type": 20},
}

CHECKED_TABLES = ["teams", "users", "tools", "subscriptions", "subscription_seats", "usage_events"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows.

    For email and tool_name the key is shown as its smallest stored spelling.
    """
    parts = []
    for table, cols, blind in KEYS:
        df = tables[table]
        if blind:
            (c,) = cols
            grouped = df.groupBy(text_key(c).alias("_k")).agg(
                F.count(F.lit(1)).alias("n_rows"), F.min(c).alias("key")
            )
        else:
            grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key"),
                "n_rows",
            )
        parts.append(
            grouped.where(F.col("n_rows") > 1).select(
                F.lit(table).alias("table_name"),
                F.lit("+".join(cols)).alias("rule"),
                "key",
                "n_rows",
            )
        )
    return _union(parts)


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Reference values that name no parent row (null references are allowed)."""
    parts = []
    for child, col, parent, pk in REFERENCES:
        per_value = (
            tables[child].where(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        parents = tables[parent].select(F.col(pk).alias(col))
        parts.append(
            per_value.join(parents, col, "left_anti").select(
                F.lit(child).alias("table_name"),
                F.lit(f"{col}->{parent}").alias("rule"),
                F.col(col).cast("string").alias("key"),
                "n_rows",
            )
        )
    return _union(parts)


def invalid_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing required values and strings longer than their declared width.

    One pass per table: every row yields the list of rules it breaks, which is
    exploded and counted per (rule, first-column value).
    """
    parts = []
    for table in CHECKED_TABLES:
        df = tables[table]
        first = df.columns[0]
        checks = [
            F.when(F.col(c).isNull(), F.lit(f"null:{c}"))
            for c in df.columns
            if c not in OPTIONAL.get(table, set())
        ] + [
            F.when(F.length(F.col(c)) > width, F.lit(f"width:{c}"))
            for c, width in WIDTHS.get(table, {}).items()
        ]
        broken = df.select(
            F.col(first).cast("string").alias("key"),
            F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("rule"),
        )
        parts.append(
            broken.groupBy("rule", "key").agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(table).alias("table_name"), "rule", "key", "n_rows"
            )
        )
    return _union(parts)


def integrity_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts of every violation found by the three checks, per check, table and rule."""
    found = _union(
        [
            duplicate_keys(tables).withColumn("check_name", F.lit("duplicate")),
            orphan_rows(tables).withColumn("check_name", F.lit("orphan")),
            invalid_values(tables).withColumn("check_name", F.lit("invalid")),
        ]
    )
    return found.groupBy("check_name", "table_name", "rule").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("n_rows").alias("n_rows")
    )
