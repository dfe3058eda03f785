"""Prepare a document collection for model training, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps;
the last one returns the training mix.  Results are written between stages, so a
failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.llm import decontamination, mixing, near_copies, personal_data, quality
from seatwise.sources.workspace import fresh_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that do not read like those labelled as good."""
    return quality.keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents contaminated with passages of benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put labels in the place of personal data."""
    return personal_data.redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Choose how much of each document the training mix takes, so that sources come near their targets."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", remove_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in the folder `root`."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
