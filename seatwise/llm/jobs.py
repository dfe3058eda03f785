"""Runnable operators: each takes a SparkSession and a folder of tables and returns a DataFrame.

The folder holds `documents.parquet` and, where a job needs them,
`benchmark.parquet`, `labels.parquet` and `embeddings.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import (
    decontamination,
    exact_copies,
    language,
    mixing,
    near_copies,
    neighbours,
    personal_data,
    quality,
    secrets,
    term_search,
    token_counts,
    toxicity,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts per kind and all spans."""
    return personal_data.personal_data_report(_table(spark, root, "documents"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of every document when sources are mixed 3 : 1 : 2 into 150% of the corpus."""
    return mixing.queue_documents(_table(spark, root, "documents"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per kind and all spans."""
    return secrets.secret_report(_table(spark, root, "documents"))


def flag_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    return decontamination.benchmark_overlap(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the vocabulary in $TOKENIZER_DIR."""
    return token_counts.count_tokens(_table(spark, root, "documents"), token_counts.read_vocabulary())


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_copies.near_copies(_table(spark, root, "documents"))


def group_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of every document, and which one of each group stays."""
    return exact_copies.exact_copies(_table(spark, root, "documents"))


def rank_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return term_search.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def _fold(folds: int):
    """A fixed fold for every document, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def identify_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a fifth of them, `held_out`, is not learned from."""
    docs = _table(spark, root, "documents")
    models = language.train(language.sequence_counts(docs.where(_fold(5) != 0)))
    return language.identify(docs, models).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "cross_entropy", "reliable")


def select_quality(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every document as good text, and whether it is in a sample of half of them that prefers good ones."""
    return quality.resample(_table(spark, root, "documents"), _table(spark, root, "labels"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of them, `held_out`, is not learned from."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.train(docs, labels.where(_fold(4) != 2))
    return toxicity.score_toxicity(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")
