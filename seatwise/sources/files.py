"""Small file-system queries (existence, listing) through Hadoop's FileSystem API.

These work on every file system Spark can read (local, HDFS, object stores).
Data itself is always read and written through DataFrames.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below `path`; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a DataFrame write to `path` finished its job commit."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file in one atomic step."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()
