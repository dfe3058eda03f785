"""File-based streams of the usage log, seat removals and subscription changes.

Files dropped into a landing folder are read in arrival (modification) order
with the declared schema; `files_per_batch` bounds each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.schemas import SCHEMAS


def table_stream(spark: SparkSession, name: str, landing_path: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_path)
    )
