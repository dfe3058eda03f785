"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str, per_class: int) -> DataFrame:
    """(key, text, label) for at most `per_class` documents of each label 0 and 1, chosen by a hash of the key.

    The chosen keys are few enough by construction to be sent to every executor,
    so the documents are not shuffled.
    """
    known = labels.select(labels[key].alias("key"), labels[label].cast("int").alias("label")).where("key is not null")
    some = [known.where(F.col("label") == i).distinct().orderBy(F.xxhash64("key"), "key").limit(per_class) for i in (0, 1)]
    chosen = F.broadcast(some[0].union(some[1]))
    return docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text")).join(chosen, "key")
