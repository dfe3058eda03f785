"""Physical layout of the usage log for repeated last-use lookups.

Clustering the log by seat, ordered by day, lets `seat_last_used` read each
seat's events together.  As a bucketed catalog table the layout is known to
the planner, so the per-seat aggregation runs without a shuffle of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatwise.schemas import EVENT_COLUMNS, SEAT_KEY


def cluster_events(events: DataFrame, path: str, buckets: int, table_name: str | None = None) -> DataFrame:
    """Rewrite the usage log grouped by (subscription_id, user_id), ordered by event_date.

    Every row is kept, repeated rows included.  With `table_name` the log is
    saved as a bucketed, sorted table at `path`; otherwise it is hash
    partitioned and sorted within partitions before a plain Parquet write.
    Returns the rewritten table.
    """
    spark = events.sparkSession
    rows = events.select(*EVENT_COLUMNS)
    order = [*SEAT_KEY, "event_date"]
    if table_name:
        (
            rows.repartition(buckets, *SEAT_KEY)  # one file for each bucket
            .write.bucketBy(buckets, *SEAT_KEY)
            .sortBy(*order)
            .option("path", path)
            .saveAsTable(table_name)
        )
        return spark.table(table_name).select(*EVENT_COLUMNS)
    rows.repartition(buckets, *SEAT_KEY).sortWithinPartitions(*order).write.parquet(path)
    from seatwise.schemas import USAGE_EVENTS

    return spark.read.schema(USAGE_EVENTS).parquet(path)
