"""Groups of near copies by SimHash fingerprints, found with BK-trees.

Two fingerprints that differ in at most r bits agree in at least one of r + 1
pieces.  Fingerprints are therefore sharded by the value of each piece, and
every shard is searched by a BK-tree: children hang on their distance to the
parent, and a search follows only distances within the radius.  Trees go where
their queries are; no tree or fingerprint table is sent to every executor.

Equal fingerprints are one node from the start.  A shard returns no more links
than it takes to connect what belongs together, and a shard beyond `SHARD`
fingerprints is cut into parts that are searched in pairs, so neither a large
group of copies nor a large group of near copies makes a task large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components
from seatwise.llm.rows import identity
from seatwise.sources.workspace import fresh_folder

SHARD = 4096
#: A tree's leaves hold up to this many fingerprints, compared all at once.
LEAF = 128
_HASHED_AT_ONCE = 1 << 15


def fingerprint(text: bytes | None, shingle: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles; 0 for texts without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, n: a + n + 1))
    starts = [0] + [e + 1 for e in ends[:max(0, len(words) - shingle)]]
    ends = ends[shingle - 1:] or ends[-1:]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(starts), _HASHED_AT_ONCE):
        part = zip(starts[i:i + _HASHED_AT_ONCE], ends[i:i + _HASHED_AT_ONCE])
        hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(joined[a:b], seed) for a, b in part]), np.uint8)
        counts += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(key, print) for each row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"].cast(pa.binary())], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(prints.view(np.int64))], ["key", "print"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(hashed, f"key {docs.schema[key].dataType.simpleString()}, print long")


class BKTree:
    """Distinct fingerprints; each child of a node is keyed by its members' distance to the node."""

    def __init__(self, values: np.ndarray, leaf: int = LEAF):
        self.values = values
        self.root = self._node(np.arange(len(values)), leaf)

    def _node(self, members: np.ndarray, leaf: int):
        if len(members) <= leaf:
            return members
        distance = np.bitwise_count(self.values[members[1:]] ^ self.values[members[0]])
        return int(members[0]), {int(d): self._node(members[1:][distance == d], leaf) for d in np.unique(distance)}

    def near(self, queries: np.ndarray, radius: int, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which queries have a neighbour among the members `left`, and which members are one; none is its own."""
        queried, member = np.zeros(len(self.values), bool), np.zeros(len(self.values), bool)
        stack = [(self.root, queries)]
        while stack:
            node, asked = stack.pop()
            if isinstance(node, tuple):
                pivot, children = node
                distance = np.bitwise_count(self.values[asked] ^ self.values[pivot]).astype(np.int16)
                if left[pivot]:
                    close = (distance <= radius) & (distance > 0)
                    queried[asked[close]] = True
                    member[pivot] |= close.any()
                for d, child in children.items():
                    follow = asked[np.abs(distance - d) <= radius]
                    if len(follow):
                        stack.append((child, follow))
            elif len(node := node[left[node]]):
                distance = np.bitwise_count(self.values[asked][:, None] ^ self.values[node][None, :])
                close = (distance <= radius) & (distance > 0)
                queried[asked[close.any(axis=1)]] = True
                member[node[close.any(axis=0)]] = True
        return queried, member


def linked(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links (by index) that connect all distinct fingerprints reachable in steps of at most `radius` bits."""
    tree = BKTree(values)
    every = np.arange(len(values))
    left, _ = tree.near(every, radius, np.ones(len(values), bool))  # most have no neighbour and are done
    links = []
    for first in np.flatnonzero(left):
        if not left[first]:
            continue
        left[first] = False
        reached = np.array([first])
        while len(reached):
            reached = np.flatnonzero(tree.near(reached, radius, left)[1])
            left[reached] = False
            links += [(first, other) for other in reached]
    return links


def _pieces(radius: int, size: int) -> list[tuple[tuple[int, int], ...]]:
    """Bit ranges (start, length) that make up each shard key.

    With p pieces, p - radius of them agree.  More pieces make longer keys: they
    are chosen so that a shard of evenly spread fingerprints stays below SHARD / 4.
    """
    for n in range(radius + 1, 65):
        cuts = [64 * i // n for i in range(n + 1)]
        agree = n - radius
        if size / 2 ** (64 * agree // n) <= SHARD / 4 or n >= radius + 4:
            return [tuple((cuts[i], cuts[i + 1] - cuts[i]) for i in chosen) for chosen in combinations(range(n), agree)]
    raise ValueError("radius must be below 64")


def near_links(prints: DataFrame, radius: int, size: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints `print` within `radius` bits of each other."""
    def bits(start: int, length: int) -> Column:
        return F.shiftrightunsigned("print", start).bitwiseAND(F.lit((1 << length) - 1))

    keys = F.array(*[
        F.struct(F.lit(i).alias("table"), F.xxhash64(*[bits(*piece) for piece in key]).alias("key"))
        for i, key in enumerate(_pieces(radius, size))
    ])
    placed = prints.select("print", F.inline(keys))
    large = placed.groupBy("table", "key").count().where(F.col("count") > SHARD).select(
        "table", "key", F.ceil(F.col("count") / (SHARD // 2)).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    placed = placed.join(large, ["table", "key"], "left").select("print", "table", "key", own.alias("own"), parts.alias("parts"))
    # Each pair of parts meets once; the fingerprints of a small shard all meet at once.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    placed = placed.select("print", "table", "key", "own", other)
    shard = F.xxhash64("table", "key", F.least("own", "other"), F.greatest("own", "other"))
    placed = placed.select(shard.alias("shard"), "print").repartition("shard").sortWithinPartitions("shard")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # of the last shard, which may go on in the next frame
        for frame in frames:
            frame = pd.concat([*held, frame])
            whole = frame["shard"].to_numpy() != frame["shard"].iloc[-1]
            held = [frame[~whole]]
            yield found(frame[whole])
        if held:
            yield found(held[0])

    def found(frame: pd.DataFrame) -> pd.DataFrame:
        shards, values = frame["shard"].to_numpy(), frame["print"].to_numpy().view(np.uint64)
        edges = np.flatnonzero(np.diff(shards)) + 1
        links = [np.zeros((0, 2), np.int64)]
        for a, b in zip([0, *edges], [*edges, len(values)]):
            if b - a > 1:
                distinct = np.unique(values[a:b])
                if pairs := linked(distinct, radius):
                    links.append(distinct[np.array(pairs)].view(np.int64))
        return pd.DataFrame(np.concatenate(links), columns=["a", "b"])

    return placed.mapInPandas(search, "a long, b long").distinct()


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """(key, fingerprint, component_id) for each row.

    Texts whose fingerprints differ in at most `radius` bits are linked;
    `component_id` is the smallest key that a text reaches by links.  Null, empty
    and blank texts have fingerprint 0.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "near_copies")
    fingerprints(docs, key, text, shingle).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    prints.groupBy("print").agg(F.min("key").alias("low")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    nodes = connected_components(near_links(distinct.select("print"), radius, distinct.count()))
    named = distinct.join(nodes.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "low", F.coalesce("component", "print").alias("component"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    named = named.join(lowest, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group of near copies, the one with the smallest key; columns unchanged.

    Only texts make copies: different texts stay, even if their keys are equal or null.
    """
    place = identity(docs[key], docs[text])
    groups = near_copies(docs.select(place.alias("place"), docs[text].alias("text")), "place", "text", **options)
    copies = groups.where(F.col("place") != F.col("component_id")).select("place").distinct()
    kept = docs.withColumn("__place", place).join(copies, F.col("__place") == copies["place"], "left_anti")
    if not groups.groupBy("place").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["__place"])  # the same text under the same key
    return kept.drop("__place")
