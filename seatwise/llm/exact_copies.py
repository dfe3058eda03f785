"""Exact copies of texts: one row of each group stays.

Texts are compared by a digest of the normalised text.  A text that very many
rows share would land in one task, so rows take one of two ways:

1. A Misra-Gries summary of every partition, added up, names the few digests
   that may be frequent.  There are never more of them than counters.
2. These are counted exactly, and the row that stays of each is chosen.  The
   result is small by construction and goes to every executor, so rows of
   frequent texts are decided where they are read.
3. The remaining digests are shuffled.  None of their groups is large.

Only keys and digests are written and shuffled, never texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from seatwise.llm.rows import identity
from seatwise.sources.workspace import fresh_folder


def text_digests(docs: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """(*keys, digest): SHA-256 of each text with A-Z lower-cased; null counts as empty."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # bytes.lower() changes A-Z only, also within UTF-8.
            texts = ((t.as_py() or b"").lower() for t in batch.column(len(keys)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keys)], pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], [*keys, "digest"])

    kinds = "".join(f"`{k}` {docs.schema[k].dataType.simpleString()}, " for k in keys)
    return docs.select(*[docs[k] for k in keys], docs[text].cast("binary")).mapInArrow(digest, f"{kinds}digest binary")


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """(digest): at most `counters` digests, among them every one held by more than 2 / counters of all rows.

    Each task keeps `counters` counts.  When there are more, the largest one beyond
    them is taken off all, so a count falls short by at most its task's rows divided
    by `counters`.  Added up over tasks the same holds for all rows.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = pa.table({"digest": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
        for batch in batches:
            new = pa.table({"digest": batch["digest"], "n": pa.array(np.ones(len(batch), np.int64))})
            total = pa.concat_tables([kept, new]).group_by("digest").aggregate([("n", "sum")])
            n = total["n_sum"].to_numpy()
            if len(n) > counters:
                n = n - np.partition(n, -counters - 1)[-counters - 1]
            kept = pa.table({"digest": total["digest"], "n": pa.array(n)}).filter(pa.array(n > 0))
        yield from kept.to_batches()

    rows = digests.count()
    sums = digests.select("digest").mapInArrow(summarise, "digest binary, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    return sums.where(F.col("n") * (counters + 1) > rows).select("digest")


def exact_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", also: Sequence[str] = (), counters: int = 4096,
) -> DataFrame:
    """(key, *also, keep_id, group_size, kept, text_sha256) for each row.

    Texts are equal when they are the same after A-Z are lower-cased; null counts as
    empty.  Of equal texts the row with the largest key stays, null being the
    smallest; `keep_id` is its key.  Of repeated rows with that key exactly one is
    `kept`.  At most `counters` texts take the way of frequent ones.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "exact_copies")
    text_digests(docs, [key, *also], text).withColumn("__row", F.monotonically_increasing_id()).write.parquet(f"{folder}/digests")
    rows = spark.read.parquet(f"{folder}/digests")
    last = F.struct(F.col(key).alias("key"), F.col("__row").alias("row"))  # in this order null is smallest

    # Written, because both ways below must agree on which texts are frequent.
    candidates = F.broadcast(frequent_digests(rows, counters))
    rows.join(candidates, "digest").groupBy("digest").agg(
        F.max(last).alias("__last"), F.count("*").alias("__n")).write.parquet(f"{folder}/frequent")
    frequent = F.broadcast(spark.read.parquet(f"{folder}/frequent"))

    group = W.partitionBy("digest")
    rare = rows.join(frequent, "digest", "left_anti").withColumn("__last", F.max(last).over(group)).withColumn("__n", F.count("*").over(group))
    return rows.join(frequent, "digest").unionByName(rare).select(
        key, *also, F.col("__last.key").alias("keep_id"), F.col("__n").alias("group_size"),
        (F.col("__row") == F.col("__last.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows that stay, one for each different text, with their columns unchanged."""
    named = docs.withColumn("__place", identity(docs[key], docs[text]))
    places = exact_copies(named, key, text, also=["__place"], **options).groupBy("__place").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
    kept = named.join(places.where("not kept").select("__place"), "__place", "left_anti").select(*docs.columns, "__place")
    if not places.where("kept and n > 1").isEmpty():
        kept = kept.dropDuplicates(["__place"])  # the same text under the same key
    return kept.drop("__place")
