"""Ranked search of a few texts ("items") in all documents, without an index of the documents.

1. An Aho-Corasick automaton of all terms of the items reads every document once
   and counts the terms in it.  Terms are guarded by boundaries on both sides, so
   only whole words match.
2. Counts over all documents give every term its weight.
3. Documents are scored a portion at a time against all items that hold their terms;
   each task passes on only its best documents for every item.
4. The best of all tasks are ranked.

The automaton grows with the items alone.  Items are searched in groups with a
bounded number of terms, one reading of the documents each.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from seatwise.sources.workspace import fresh_folder

#: Terms are runs of ASCII letters and digits and of everything beyond ASCII. All other bytes end a term.
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Each byte as itself, A-Z as a-z, separators as a space.
_BYTES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()
#: Scores held at once by a task: documents times items.
_SCORES_AT_ONCE = 1 << 22


def _guarded(text: bytes | None) -> bytes:
    """Lower-cased text with a space on either side of every term."""
    return b" " + (text or b"").translate(_BYTES) + b" "


def _item_groups(items: DataFrame, item: str, text: str, max_terms: int) -> Iterator[dict]:
    """Items with their sets of terms, in groups of at most `max_terms` terms (or of one larger item)."""
    group: dict = {}
    size = 0
    rows = items.select(items[item].alias("item"), items[text].cast("binary").alias("text")).orderBy("item")
    for row in rows.toLocalIterator():
        terms = set(_guarded(row["text"]).split())
        if group and size + len(terms) > max_terms and row["item"] not in group:
            yield group
            group, size = {}, 0
        group.setdefault(row["item"], set()).update(terms)
        size += len(terms)
    if group:
        yield group


def count_terms(docs: DataFrame, terms: list[bytes], key: str, text: str) -> DataFrame:
    """(key, n, terms, counts): each document's number of terms, and which of `terms` it holds how often."""
    automaton = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", i)  # one character for each byte
    automaton.make_automaton()
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for value in batch["text"]:
                words = _guarded(value.as_py())
                held = Counter(map(itemgetter(1), shared.value.iter(words.decode("latin-1")))) if terms else {}
                lengths.append(len(words.split()))
                found.append(list(held.keys()))
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["key", "n", "terms", "counts"])

    rows = docs.select(docs[key].alias("key"), docs[text].cast("binary").alias("text"))
    return rows.mapInArrow(scan, f"key {rows.schema['key'].dataType.simpleString()}, n long, terms array<int>, counts array<long>")


def _term_weights(counted: DataFrame, n_terms: int, n_docs: int) -> np.ndarray:
    """floor(1000 ln((2N + 2) / (2 df + 1))) of each term."""
    held = np.zeros(n_terms, np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[term] = n
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)


def _best(counted: DataFrame, holders: list[np.ndarray], weights: np.ndarray, n_items: int, n_docs: int, n_all: int, top: int) -> DataFrame:
    """(item, key, score): the `top` documents of each task for every item."""
    shared = counted.sparkSession.sparkContext.broadcast((holders, weights))

    def portion(lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Scores of some documents for all items."""
        holders, weights = shared.value
        doc = np.repeat(np.arange(len(lengths)), np.diff(offsets))
        norm = 10 + 90 * lengths * n_docs // max(n_all, 1)
        part = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[doc]))
        scores = np.zeros((n_items, len(lengths)), np.int64)
        order = np.argsort(terms, kind="stable")
        edges = np.flatnonzero(np.diff(terms[order])) + 1
        for rows in np.split(order, edges) if len(order) else []:  # one term at a time: a document holds it once
            scores[np.ix_(holders[terms[rows[0]]], doc[rows])] += part[rows]
        return scores

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = pa.table({"item": pa.array([], pa.int32()), "key": pa.array([], kind), "score": pa.array([], pa.int64())})
        for whole in batches:
            for first in range(0, len(whole), step):
                batch = whole.slice(first, step)
                terms, counts = batch["terms"], batch["counts"]
                offsets = terms.offsets.to_numpy()
                scores = portion(batch["n"].to_numpy(), terms.flatten().to_numpy(), counts.flatten().to_numpy(), offsets)
                # The portion's candidates: everything as good as an item's top-th best document.
                least = np.partition(scores, -min(top, len(batch)), axis=1)[:, -min(top, len(batch))]
                item, doc = np.nonzero((scores >= least[:, None]) & (scores > 0))
                new = pa.table({"item": pa.array(item.astype(np.int32)), "key": batch["key"].take(pa.array(doc)), "score": pa.array(scores[item, doc])})
                merged = pa.concat_tables([best, new]).sort_by([("item", "ascending"), ("score", "descending"), ("key", "ascending")])
                items = merged["item"].to_numpy()
                rank = np.arange(len(items)) - np.searchsorted(items, items)
                best = merged.filter(pa.array(rank < top)).combine_chunks()
        yield from best.to_batches()

    step = max(1, _SCORES_AT_ONCE // max(n_items, 1))  # documents
    kind = pa.int64() if counted.schema["key"].dataType.typeName() == "long" else pa.string()
    return counted.mapInArrow(score, f"item int, key {counted.schema['key'].dataType.simpleString()}, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
    top: int = 10, max_terms: int = 1_000_000,
) -> DataFrame:
    """(item, rank, key, score): the `top` documents with the highest scores for each item.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  A
    document's score adds up, over the distinct terms of the item that it holds, the
    term's weight times a share that grows with the term's count and falls with the
    document's length.  Only scores above 0 count; of equal scores the smaller key
    comes first, null last.  Null and empty texts have no terms.  Rows that share an item
    id are one item with the terms of all their texts.  `key` is a long or a string.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "term_search")
    kinds = f"`{item}` {items.schema[item].dataType.simpleString()}, rank int, `{key}` {docs.schema[key].dataType.simpleString()}, score long"
    ranked = spark.createDataFrame([], kinds)
    for number, group in enumerate(_item_groups(items, item, item_text, max_terms)):
        names = list(group)
        terms = sorted(set().union(*group.values()))
        place = {term: i for i, term in enumerate(terms)}
        holders: list[list[int]] = [[] for _ in terms]
        for i, name in enumerate(names):
            for term in group[name]:
                holders[place[term]].append(i)

        count_terms(docs, terms, key, text).write.parquet(f"{folder}/counted{number}")
        counted = spark.read.parquet(f"{folder}/counted{number}")
        n_docs, n_all = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = _term_weights(counted, len(terms), n_docs)
        best = _best(counted, [np.array(h, np.int64) for h in holders], weights, len(names), n_docs, n_all, top)
        in_order = W.partitionBy("item").orderBy(F.desc("score"), F.col("key").asc_nulls_last())
        named = spark.createDataFrame(list(enumerate(names)), f"item int, name {items.schema[item].dataType.simpleString()}")
        rows = best.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top).join(F.broadcast(named), "item")
        ranked = ranked.union(rows.select("name", "rank", "key", "score"))
    return ranked
