"""Approximate nearest neighbours by counting collisions of projections.

Each vector is projected on random lines, and each line keeps its projections
sorted.  A query opens a window around its own projection on some of the lines
and widens these windows step by step (virtual rehashing).  A vector that lies in
enough of the windows has collided often enough to be close, and only then is its
distance computed.

The lines a query uses are those on which it lies furthest out.  A window there
is as likely to hold a close vector as on any other line, but it holds few others,
so that fewer collisions are counted and they tell more.

Vectors are dealt into blocks and queries into groups.  One task searches one
block for one group, so neither side is broadcast and memory is bounded; the
nearest of all blocks are then merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLOCK = 16384


class ProjectionIndex:
    """Sorted projections of a block of vectors.

    A query opens windows on `opened` of the `lines`.  A vector is verified once it
    lies in `threshold` of them.  Windows widen by `growth` until `spare` vectors
    are verified for each neighbour asked for.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int = 512, opened: int = 32, threshold: float = 0.5,
                 growth: float = 1.25, spare: int = 20, seed: int = 7):
        self.ids, self.vectors, self.distinct = ids, vectors, len(np.unique(ids))
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], lines))
        projected = (vectors @ self.lines).T
        self.middle, self.spread = projected.mean(axis=1), np.maximum(projected.std(axis=1), 1e-12)
        # The lines lie one after another in a single sorted array, wide gaps between them.
        self.shift = np.arange(lines) * (8 * np.abs(projected).max() + 1)
        self.sorted, self.order = np.empty(projected.size), np.empty(projected.size, np.int32)
        for i, line in enumerate(projected):
            own = slice(i * len(ids), (i + 1) * len(ids))
            self.order[own] = order = np.argsort(line, kind="stable")
            self.sorted[own] = line[order] + self.shift[i]
        self.step = float(self.spread.mean()) / 3
        self.opened, self.threshold, self.growth, self.spare = opened, int(np.ceil(threshold * opened)), growth, spare

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, float]]:
        """The k nearest ids found, nearest first, ties to the smaller id. An id counts by its nearest vector."""
        size = len(self.ids)
        centres = query @ self.lines
        lines = np.sort(np.argsort(-np.abs(centres - self.middle) / self.spread, kind="stable")[:self.opened])
        first, centres = lines * size, (centres + self.shift)[lines]
        enough = min(self.distinct, self.spare * k)
        collisions = np.zeros(size, np.int64)

        def place(values: np.ndarray, side: str = "left") -> np.ndarray:
            """Where values belong on their own lines, however far beyond the ends they lie."""
            return np.clip(np.searchsorted(self.sorted, values, side), first, first + size)

        low = high = place(centres)
        width = self.step
        while True:
            new_low, new_high = place(centres - width), place(centres + width, "right")
            entered = [self.order[a:b] for a, b in zip([*new_low, *high], [*low, *new_high])]
            collisions += np.bincount(np.concatenate(entered), minlength=size)
            low, high = new_low, new_high
            close = np.flatnonzero(collisions >= self.threshold)
            verified = len(close) if self.distinct == size else len(np.unique(self.ids[close]))
            if verified >= enough or (low == first).all() and (high == first + size).all():
                break
            width *= self.growth
        close = close[self.ids[close] != query_id]
        distance = np.sqrt(((self.vectors[close] - query) ** 2).sum(axis=1))
        best = np.lexsort((self.ids[close], distance))
        best = best[np.sort(np.unique(self.ids[close[best]], return_index=True)[1])[:k]]
        return [(int(self.ids[close[i]]), float(distance[i])) for i in best]


def _distinct(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows without those that repeat both id and vector."""
    vectors = [np.asarray(v).tobytes() for v in rows["v"]]
    return rows[~pd.DataFrame({"id": rows["id"].to_numpy(), "v": vectors}).duplicated().to_numpy()]


def nearest(
    vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10, block: int = BLOCK,
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest other vectors by Euclidean distance.

    Vectors that are null, zero, or hold a null, NaN or infinite component take no
    part.  Vectors are compared with those of their own length.  A row is not its
    own neighbour, nor are rows that repeat its id.  Rows with the same id count as
    one: the distance between two ids is the smallest between their vectors, and no
    neighbour takes two ranks.
    """
    exact = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(vectors[key].cast("bigint").alias("id"), exact.alias("v"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    size, asked = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = (max(1, -(-n // most)) for n, most in ((size, block), (asked, 4 * block)))  # queries need no index

    def dealt(rows: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        """Rows in their own block, once for each block of the other side."""
        return rows.select(
            "id", "v", F.size("v").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            queries, block = _distinct(queries), _distinct(block)
            index = ProjectionIndex(block["id"].to_numpy(), np.stack(block["v"].to_numpy()))
            for query, v in zip(queries["id"], queries["v"]):
                found += [(query, *near) for near in index.search(query, np.asarray(v), k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    sides = ["dim", "part", "block"]
    queries = dealt(usable.where("asks"), "part", groups, "block", blocks).groupBy(*sides)
    found = queries.cogroup(dealt(usable, "block", blocks, "part", groups).groupBy(*sides)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
