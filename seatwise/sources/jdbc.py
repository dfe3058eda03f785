"""Transfer of the audit tables to and from a relational database over JDBC.

Reads are split into parallel slices on a numeric key column: Spark issues one
query per slice, and the first and last slices are open-ended, so rows outside
the given bounds are read too and no row is read twice.  Writes go parents
before children, in parallel batches, each table into a staging table first;
a table is only replaced by its staging copy once the staging write has
finished, so a failed write leaves no partly written table behind as complete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.schemas import AUDIT_TABLES, LOAD_ORDER, SCHEMAS

# Key column used to slice each table on read.
SLICE_KEYS = {
    "teams": "team_id",
    "users": "user_id",
    "tools": "tool_id",
    "subscriptions": "subscription_id",
    "subscription_seats": "seat_id",
    "usage_events": "event_id",
}


@dataclass(frozen=True)
class JdbcSettings:
    url: str
    user: str
    password: str
    driver: str | None = None

    @classmethod
    def from_mapping(cls, settings: dict) -> "JdbcSettings":
        missing = [k for k in ("url", "user", "password") if not settings.get(k)]
        if missing:
            raise ValueError(f"missing JDBC connection setting(s): {', '.join(missing)}")
        return cls(settings["url"], settings["user"], settings["password"], settings.get("driver"))

    def properties(self) -> dict[str, str]:
        props = {"user": self.user, "password": self.password}
        if self.driver:
            props["driver"] = self.driver
        return props


@dataclass(frozen=True)
class Slicing:
    column: str
    lower: int
    upper: int
    slices: int

    def __post_init__(self):
        if self.slices < 1:
            raise ValueError("slice count must be at least 1")
        if self.upper < self.lower:
            raise ValueError("upper bound must not be below the lower bound")


def typed(df: DataFrame, name: str) -> DataFrame:
    """Cast the columns read from the database to the declared types; status as stored."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, settings: JdbcSettings, name: str, slicing: Slicing) -> DataFrame:
    """Read one table in parallel slices of its key column."""
    df = spark.read.jdbc(
        url=settings.url,
        table=name,
        column=slicing.column,
        lowerBound=slicing.lower,
        upperBound=slicing.upper,
        numPartitions=slicing.slices,
        properties=settings.properties(),
    )
    return typed(df, name)


def read_tables(
    spark: SparkSession, settings: JdbcSettings | dict, slicing: dict[str, Slicing]
) -> dict[str, DataFrame]:
    """Read the six audit tables, each in parallel slices."""
    if not isinstance(settings, JdbcSettings):
        settings = JdbcSettings.from_mapping(settings)
    missing = [n for n in AUDIT_TABLES if n not in slicing]
    if missing:
        raise ValueError(f"no slicing given for table(s): {', '.join(missing)}")
    return {name: read_table(spark, settings, name, slicing[name]) for name in AUDIT_TABLES}


def write_tables(
    tables: dict[str, DataFrame],
    settings: JdbcSettings | dict,
    batch_size: int = 10000,
    partitions: int | None = None,
    staging_suffix: str = "_staging",
) -> None:
    """Write the six tables, parents first, through staging tables.

    Each table is written in parallel batches to `<name><suffix>`, then copied
    into `<name>` with one overwrite from the finished staging table.
    """
    if not isinstance(settings, JdbcSettings):
        settings = JdbcSettings.from_mapping(settings)
    props = settings.properties()
    for name in LOAD_ORDER:
        df = tables[name].select(*SCHEMAS[name].fieldNames())
        if partitions:
            df = df.repartition(partitions)
        options = dict(props, batchsize=str(batch_size))
        df.write.mode("overwrite").jdbc(settings.url, f"{name}{staging_suffix}", properties=options)
        spark = df.sparkSession
        staged = spark.read.jdbc(settings.url, f"{name}{staging_suffix}", properties=props)
        staged.write.mode("overwrite").option("truncate", "true").jdbc(settings.url, name, properties=options)
