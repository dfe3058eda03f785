"""Find passages of benchmark items in documents: a prefix-filtered set join.

An item's window occurs in a document only if all shingles of the window do, so
joining on the rarest one finds every candidate.

1. Count how often each shingle of the items occurs in the documents.
2. In each window, choose the rarest shingle as its anchor.
3. Join documents and items on the anchors.  Only shingles that may be anchors
   leave the scan, each with the words around it.
4. Verify: extend the match word by word around the anchor.  A match at least
   as long as a window covers all windows that occur there.

The scans recognise shingles by a bit table whose size is fixed.  What it lets
through by chance, the join removes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from seatwise.llm.rows import identity
from seatwise.llm.word_stream import word_blocks
from seatwise.sources.workspace import fresh_folder

#: Slots of the bit table: 4 MB, whatever the size of the benchmark.
SLOTS = 1 << 25


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)).astype(np.int64) & (SLOTS - 1)


def item_shingles(items: DataFrame, item: str, text: str, window: int, shingle: int) -> DataFrame:
    """(row, item, windows, window, at, length, shingle, words, place): every shingle of every item.

    `window` is the length of the item's windows: `window` words or, for an item with
    fewer, all of them; `windows` is their number.  `words` are the words of all windows
    that hold the shingle, which is at `place` among them.
    """
    names = ["row", "item", "windows", "window", "at", "length", "shingle", "words", "place"]
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.int32()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch["text"]):
                out = []
                for i, row in enumerate(block.rows):
                    first, last = int(block.first[i]), int(block.first[i + 1])
                    if first == last:
                        continue
                    size = min(window, last - first)
                    k = min(shingle, size)
                    hashes = block.runs(k)[first:last - k + 1].view(np.int64)
                    own = (batch["row"][row].as_py(), batch["item"][row].as_py(), last - first - size + 1, size)
                    for at, value in enumerate(hashes.tolist()):
                        begin = max(0, at - size + k)
                        out.append((*own, at, k, value, block.text(first + begin, min(last, first + at + size)), at - begin))
                columns = list(zip(*out)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    rows = items.select(F.monotonically_increasing_id().alias("row"), items[item].cast("string").alias("item"), items[text].alias("text"))
    return rows.mapInArrow(cut, "row long, item string, windows int, window int, at int, length int, shingle long, words string, place int")


def _bit_table(shingles: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Slots taken by the shingles, as bits, and the shingle lengths. At most SLOTS numbers reach the driver."""
    slot = F.shiftright("shingle", 20).bitwiseAND(F.lit(SLOTS - 1))
    table = np.zeros(SLOTS, bool)
    table[np.array([r[0] for r in shingles.select(slot).distinct().toLocalIterator()], np.int64)] = True
    return np.packbits(table), [r[0] for r in shingles.select("length").distinct().collect()]


def _hits(block, table: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = block.runs(length)
    slot = _slot(hashes)
    found = np.flatnonzero((table[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & (hashes > 0))
    return found, hashes[found].view(np.int64)


def _occurrences(docs: DataFrame, table, lengths: list[int]) -> DataFrame:
    """(shingle, n): how often shingles of the items occur in the documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_hits(block, table.value, k)[1] for block in word_blocks(batch["text"]) for k in lengths]
            values, n = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n.astype(np.int64))], ["shingle", "n"])

    counted = docs.select("text").mapInArrow(count, "shingle long, n long")
    return counted.groupBy("shingle").agg(F.sum("n").alias("n"))


def _anchored(docs: DataFrame, table, lengths: list[int], window: int, shingle: int) -> DataFrame:
    """Documents with their number of words and the places of possible anchors, with the words around them.

    An anchor shorter than `shingle` is a whole item, so nothing around it matters.
    """
    place = "array<struct<shingle:long,at:int,before:string,after:string>>"
    kind = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.string()), ("after", pa.string())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch["text"]):
                places: list[list] = [[] for _ in block.rows]
                for k in lengths:
                    found, shingles = _hits(block, table.value, k)
                    around = window - k if k == shingle else 0
                    for i, row, value in zip(found, np.searchsorted(block.first, found, "right") - 1, shingles):
                        first, last = block.first[row], block.first[row + 1]
                        places[row].append({
                            "shingle": int(value), "at": int(i - first),
                            "before": block.text(max(first, i - around), i), "after": block.text(i, min(last, i + k + around)),
                        })
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(block.rows.start, len(block.rows)), pa.array(np.diff(block.first).astype(np.int64)), pa.array(places, kind)],
                    ["key", "n_words", "places"],
                )

    return docs.mapInArrow(search, f"key {docs.schema['key'].dataType.simpleString()}, n_words long, places {place}")


def _verified(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Matching stretches of document words around each joined anchor, at least one window long."""
    for pair in pairs:
        begins, ends = [], []
        for before, after, words, at, window, place in zip(pair.before, pair.after, pair.words, pair["at"], pair.window, pair.place):
            item, left, right = words.split(" "), before.split(" ") if before else [], after.split(" ")
            forward = next((i for i, (a, b) in enumerate(zip(right, item[at:])) if a != b), min(len(right), len(item) - at))
            back = next((i for i, (a, b) in enumerate(zip(left[::-1], item[:at][::-1])) if a != b), min(len(left), at))
            long_enough = back + forward >= window
            begins.append(place - back if long_enough else -1)
            ends.append(place + forward)
        out = pair[["row", "item"]].assign(begin=begins, end=ends)
        yield out[out.begin >= 0]


def benchmark_overlap(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = 13, shingle: int = 4, min_share: float = 0.05,
) -> DataFrame:
    """One row per document: words, words within benchmark passages, and the items they come from.

    Returns (key, n_words, n_hit, n_items, items_sha256, contaminated).  Words are
    runs of letters, digits and non-ASCII characters, A-Z lower-cased.  A window is
    `window` words of an item, or all of a shorter item.  A document is
    contaminated if at least `min_share` of its words, and at least one, lie in
    windows.  Documents without words (null or empty) are not; items without words
    never match.  Rows with equal keys are judged one by one.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "decontamination")
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    item_shingles(items, item, item_text, window, shingle).write.parquet(f"{folder}/shingles")
    shingles = spark.read.parquet(f"{folder}/shingles")

    bits, lengths = _bit_table(shingles)
    seen = _occurrences(texts, spark.sparkContext.broadcast(bits), lengths)
    ranked = shingles.join(seen, "shingle", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    # The window from each word on holds the next `window - length + 1` shingles. Its anchor is the rarest.
    rarest = F.min(F.struct("n", "at", "shingle", "words", "place"))
    ahead = W.partitionBy("row").orderBy("at").rowsBetween(0, max(0, window - shingle))
    (
        ranked.select("item", "windows", "window", "length", F.col("at").alias("begin"), rarest.over(ahead).alias("a")).where("begin < windows")
        .select("item", "window", "a.shingle", "a.words", F.col("a.place").alias("at"), "length").distinct()
        .write.parquet(f"{folder}/anchors")
    )
    anchors = spark.read.parquet(f"{folder}/anchors")

    bits, lengths = _bit_table(anchors)
    found = _anchored(texts, spark.sparkContext.broadcast(bits), lengths, window, shingle)
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    candidates = found.select("row", F.inline("places")).withColumnRenamed("at", "place").join(anchors, "shingle")
    hits = candidates.select("row", "item", "before", "after", "words", "at", "window", "place").mapInPandas(
        _verified, "row long, item string, begin int, end int").distinct()
    earlier = W.partitionBy("row").orderBy("begin", "end", "item").rowsBetween(W.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    by_row = hits.withColumn("covered", covered).groupBy("row").agg(
        F.sum("covered").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    names = F.coalesce("items", F.array().cast("array<string>"))
    return found.select("row", "key", "n_words").join(by_row, "row", "left").select(
        F.col("key").alias(key), "n_words", n_hit.alias("n_hit"), F.size(names).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * min_share)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged.

    Each is judged by its own text, also where keys are null or repeat.
    """
    place = identity(docs[key], docs[text])
    judged = benchmark_overlap(docs.select(place.alias("place"), docs[text].alias("text")), items, "place", "text", **options)
    bad = judged.where("contaminated").select("place").distinct()
    return docs.join(bad, place == bad["place"], "left_anti")
