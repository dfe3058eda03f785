"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document's virtual finish
time is the number of words its source has served up to and including it,
divided by the source's target.  Serving all queues in order of finish time
uses up the total budget exactly at virtual time 1, where each source has
served its target, so the budget cuts every queue at time 1.

The order within a source needs a running sum over all its documents.  It is
built from sums per hash range of documents, so a source holding most of the
rows is spread over many tasks.  Only (key, source, size) rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from seatwise.sources.workspace import fresh_folder

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """(source, source_size, target) per source, from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn.  Together
    they get `share` times the size of everything; none gets more than
    `max_repeats` times its own size, and what it cannot use goes to the others
    by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    everything = W.partitionBy()
    # Sources reach their limit in order of limit / weight. One is held at its limit if the share it
    # would get, once those before it are held at theirs, is larger.
    by_limit = W.orderBy((F.col("limit") / F.col("weight")), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(W.unboundedPreceding, -1)
    return (
        totals.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(max_repeats))
        .withColumn("budget", F.sum("source_size").over(everything) * float(share))
        .withColumn("left_budget", F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("held", F.col("left_budget") * F.col("weight") >= F.col("limit") * F.col("left_weight"))
        .withColumn("free_budget", F.col("budget") - F.coalesce(F.sum(F.when(F.col("held"), F.col("limit"))).over(everything), F.lit(0.0)))
        .withColumn("free_weight", F.sum(F.when(~F.col("held"), F.col("weight"))).over(everything))
        .select(
            "source", "source_size",
            F.when(F.col("held"), F.col("limit"))
            .otherwise(F.col("free_budget") * F.col("weight") / F.col("free_weight")).alias("target"),
        )
    )


def _served(start: Column, size: Column, target: Column) -> Column:
    """Words of a document that lie before its source's target, if it starts after `start` words."""
    return F.greatest(F.lit(0), F.least(size, F.round(target).cast("bigint") - start))


def queue_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2,
    seed: int = 17, rows_per_range: int = 5_000, also: Sequence[str] = (),
) -> DataFrame:
    """One row per document with what the mix takes of it.

    Returns (key, *also, size, source_size, target, taken, finish), ordered by `finish`,
    the virtual time at which the document is first served in full.  Size counts
    words; a null or empty text has none and is never taken.  A source is served
    again from its first document once all are served, up to `max_repeats` times.
    The document at the end of a source's target is taken in part, so a source's
    `taken` adds up to its target rounded to words.  Reruns agree: the shuffle is
    a hash of the key; rows with equal keys are ordered by size, then by the columns `also`.
    """
    spark = docs.sparkSession
    path = f"{fresh_folder(spark, 'mix')}/sizes"
    # Texts are read once. Everything below works on these narrow rows.
    docs.select(
        docs[key].alias("key"), docs[source].alias("source"),
        F.coalesce(F.regexp_count(docs[text], F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(docs[key], F.lit(seed)).alias("at"), *[docs[c] for c in also],
    ).write.parquet(path)
    sizes = spark.read.parquet(path)
    ranges = max(1, sizes.count() // rows_per_range)
    # Ranges follow the order of the hash, so the queue is the same whatever their number.
    upper = F.shiftright("at", 32) + F.lit(1 << 31)
    sizes = sizes.withColumn("range", F.shiftright(upper * F.lit(ranges), 32))

    same = F.col("a.source").eqNullSafe(F.col("b.source"))
    targets = source_targets(sizes, weights, share, max_repeats)
    starts = sizes.groupBy("source", "range").agg(F.sum("size").alias("words")).select(
        "source", "range",
        F.coalesce(
            F.sum("words").over(W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)
        ).alias("range_start"),
    )
    starts = starts.alias("a").join(targets.alias("b"), same).select("a.*", "b.source_size", "b.target")
    in_range = W.partitionBy("source", "range").orderBy("at", "key", "size", *also).rowsBetween(W.unboundedPreceding, -1)
    queued = (
        sizes.withColumn("in_range", F.coalesce(F.sum("size").over(in_range), F.lit(0))).alias("a")
        .join(starts.alias("b"), same & (F.col("a.range") == F.col("b.range")))
        .select("a.key", *[f"a.{c}" for c in also], "a.size", "b.source_size", "b.target", (F.col("b.range_start") + F.col("a.in_range")).alias("start"))
    )
    taken = sum((_served(F.col("start") + F.col("source_size") * i, F.col("size"), F.col("target")) for i in range(max_repeats)), F.lit(0))
    finish = F.when(F.col("target") > 0, (F.col("start") + F.col("size")) / F.col("target"))
    return queued.select(
        F.col("key").alias(key), *also, "size", "source_size", "target", taken.cast("bigint").alias("taken"), finish.alias("finish"),
    ).orderBy(F.col("finish").asc_nulls_last(), key)


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The documents of the mix, each with `taken` (its words to use, repeats counted) and `finish`.

    Documents of which the mix takes nothing are left out.  Rows with equal or null
    keys are taken one by one.  Columns named `taken` or `finish` are replaced.  Options are those of `queue_documents`.
    """
    # Numbers given while reading could change from one reading to the next, so they are written.
    path = f"{fresh_folder(docs.sparkSession, 'mix')}/numbered"
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    queue = queue_documents(rows, key, text, source, also=["__row"], **options).where("taken > 0")
    return rows.drop("taken", "finish").join(queue.select("__row", "taken", "finish"), "__row").drop("__row")
