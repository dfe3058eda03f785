"""Select documents that read like good ones: importance resampling with hashed n-grams.

Two generative models give the probability of a text: one of good documents,
one of the whole corpus.  Both are counts of hashed sequences of three bytes,
which keep case, digits and punctuation.  A document's log weight is the log ratio
of the two, averaged over its sequences, so that long texts do not outweigh short ones.

`resample` draws documents in proportion to their weights, without replacement, by
adding Gumbel noise to the log weights and keeping the highest.  `keep_good` is a
plain threshold on the same weights, for when all good documents should stay.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.labelled import labelled_sample
from seatwise.llm.rows import identity
from seatwise.sources.workspace import fresh_folder

BUCKETS = 1 << 16
_AT_ONCE = 1 << 18  # bytes


def _buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all three-byte sequences, and where each text's begin. Two line ends keep texts apart."""
    data = np.frombuffer(b"\n\n" + b"".join(t + b"\n\n" for t in texts), np.uint8).astype(np.uint32)
    sequences = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return (sequences * np.uint32(2654435761)) >> np.uint32(16), np.cumsum([0] + [len(t) + 2 for t in texts])


def _portions(texts: list[bytes]) -> Iterator[range]:
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _AT_ONCE or i == len(texts) - 1:
            yield range(first, i + 1)
            first, size = i + 1, 0


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Number of sequences in each bucket over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            texts = _texts(batch[0])
            for some in _portions(texts):
                total += np.bincount(_buckets([texts[i] for i in some])[0], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    total = np.zeros(BUCKETS)
    for bucket, n in docs.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def log_ratios(target: np.ndarray, raw: np.ndarray, smoothing: float = 0.5) -> np.ndarray:
    """log P(bucket | target) - log P(bucket | raw)."""
    p, q = (n + smoothing for n in (target, raw))
    return np.log(p / p.sum()) - np.log(q / q.sum())


def log_weights(docs: DataFrame, ratios: np.ndarray, keys: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """(*keys, log_weight) for each row: the mean log ratio of its sequences, 0 for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, weights = _texts(batch[len(keys)]), [np.zeros(0)]
            for some in _portions(texts):
                buckets, first = _buckets([texts[i] for i in some])
                sizes = np.diff(first)
                weights.append(np.where(sizes > 2, np.add.reduceat(shared.value[buckets], first[:-1]) / sizes, 0.0))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keys)], pa.array(np.concatenate(weights))], [*keys, "log_weight"])

    kinds = "".join(f"`{k}` {docs.schema[k].dataType.simpleString()}, " for k in keys)
    return docs.select(*[docs[k] for k in keys], docs[text]).mapInArrow(weigh, f"{kinds}log_weight double")


def kth_largest(values: DataFrame, k: int, bins: int = 1024) -> float:
    """The k-th largest of a column `value` of finite numbers, exactly; k from 1.

    Counts values in equal bins and goes on within the bin that holds the k-th, so
    at most `bins` numbers reach the driver at a time.
    """
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        width = (high - low) / bins
        inside = values.where(F.col("value").between(low, high))
        place = F.least(F.floor((F.col("value") - low) / width), F.lit(bins - 1)).alias("bin")
        counts = inside.groupBy(place).agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        for row in sorted(counts.collect(), reverse=True):
            if row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def _good_ratios(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int) -> np.ndarray:
    """Log ratios of good documents to all; zeros if no document is labelled as good."""
    target = bucket_counts(labelled_sample(docs, labels, label, key, text, per_class).where("label = 1"))
    return log_ratios(target, bucket_counts(docs, text)) if target.any() else np.zeros(BUCKETS)


def resample(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    share: float = 0.5, keep: int | None = None, temperature: float = 0.1, per_class: int = 20_000, seed: int = 23,
) -> DataFrame:
    """(key, log_weight, draw, selected) for each row: a random sample that prefers good texts.

    `keep` rows are selected, or else a `share` of all.  A row's chance follows
    exp(log_weight / temperature): at a low temperature weights count more and chance
    less.  The target model is fitted on at most `per_class` documents labelled 1, the
    raw model on all documents.  Without a labelled document all chances are equal.

    The noise is a hash of key, text and `seed`: reruns select the same rows, another
    seed selects others.  Rows that tie with the last one selected, as repeated rows
    do, are selected too.
    """
    ratios = _good_ratios(docs, labels, key, text, label, per_class)
    uniform = (F.shiftrightunsigned("__noise", 11) + 0.5) / float(1 << 53)
    noisy = docs.select(key, text, F.xxhash64(F.col(key), F.col(text), F.lit(seed)).alias("__noise"))
    drawn = log_weights(noisy, ratios, [key, "__noise"], text).select(
        key, "log_weight", (F.col("log_weight") / temperature - F.log(-F.log(uniform))).alias("draw"))
    path = f"{fresh_folder(docs.sparkSession, 'quality')}/weights"
    drawn.write.parquet(path)
    weights = docs.sparkSession.read.parquet(path)
    if keep is None:
        keep = round(share * weights.count())
    least = kth_largest(weights.select(F.col("draw").alias("value")), keep) if 0 < keep < weights.count() else None
    return weights.withColumn("selected", F.lit(keep > 0) if least is None else F.col("draw") >= least)


def keep_good(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    margin: float = 0.3, per_class: int = 20_000,
) -> DataFrame:
    """The documents that read like good ones, with their columns unchanged.

    A text stays if its log weight is at least -`margin`: texts in languages or on
    topics that the good sample has less of fall somewhat short of the corpus.  Null and
    empty texts stay, as does everything if no document is labelled as good.  Each
    document is judged by its own text, also where keys are null or repeat.
    """
    place = identity(docs[key], docs[text])
    ratios = _good_ratios(docs, labels, key, text, label, per_class)
    weights = log_weights(docs.withColumn("__place", place), ratios, ["__place"], text)
    good = weights.where(F.col("log_weight") >= -margin).select("__place").distinct()
    return docs.join(good, place == good["__place"], "left_semi")
