"""Spark settings the audit jobs are designed around.

The jobs leave join and partition choices to adaptive execution: broadcast
when a side is measured small, skew-join splitting of a partition holding a
hot key (a company-wide subscription), and coalescing of small shuffle
partitions.  `recommended_settings` states those choices for a cluster of a
given size; `audit_session` builds a session with them, letting explicit
settings win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_settings(total_cores: int) -> dict[str, str]:
    """Settings for a cluster with `total_cores` executor cores in all."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Target size of a shuffle partition after coalescing.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        # Start wide (3 partitions per core) and let adaptive execution coalesce.
        "spark.sql.shuffle.partitions": str(max(8, 3 * int(total_cores))),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        # Dates and the late-usage deadline are defined in UTC.
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
    }


def audit_session(app_name: str = "seatwise", total_cores: int = 8, master: str | None = None, **overrides) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = recommended_settings(total_cores)
    settings.update({k.replace("__", "."): str(v) for k, v in overrides.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
