"""Merkle manifest of a dataset: prove that single rows belong to it unchanged.

Every row has a digest, its leaf.  The leaves of a group (say, a language) form
a tree: each run of `arity` neighbours is hashed into their parent until one
node is left, the group's subroot.  The subroots form a tree in the same way, up
to the root.  A row with the siblings on its way up gives the root again; a row
that was changed gives another.

A tree is cut into blocks of neighbours, and all levels of a block are worked
out in one window over its rows.  A node stands in the row of its first leaf, so
the siblings on a level are a fixed number of rows away.  The tops of the blocks
are the leaves of the next, smaller table.  So a group of any size is spread
over many tasks, and each row is shuffled twice however high the tree is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from seatwise.sources.workspace import fresh_folder

#: A block holds at most about this many nodes, few enough to stay in memory.
BLOCK = 1024
#: The siblings on the way up: for each level those to the left and those to the right.
PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each as its length in UTF-8 bytes, a colon and the value, or `-` if null."""
    texts = [v.cast("string") for v in values]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way up give."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def siblings(path: Column) -> Column:
    """The digests on the way up, level by level from left to right, as one text."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), "")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(rows: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """Rows with `at`, their place from 0 in their `tree`, and `nodes`, the number of rows in it.

    Rows are dealt to tasks by ranges and sorted there.  A number that counts the rows
    of each task, less the first one of the tree in that task, plus the rows of the
    tree in earlier tasks gives the place.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = _written(ranged.withColumn("serial", F.monotonically_increasing_id()), folder)
    task = F.shiftright("serial", 33)
    in_tree = W.partitionBy("tree")
    earlier = in_tree.orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    starts = placed.groupBy("tree", task.alias("task")).agg(F.count("*").alias("n"), F.min("serial").alias("first")).select(
        F.col("tree").alias("of_tree"), "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(in_tree).alias("nodes"))
    return placed.join(starts, (F.col("tree") == F.col("of_tree")) & (task == F.col("task"))).withColumn(
        "at", F.col("serial") + F.col("shift")).drop("serial", "of_tree", "task", "shift")


def _climbed(nodes: DataFrame, arity: int, height: int) -> DataFrame:
    """Nodes with `path`, the siblings on the way to the top of their block, and `top`, the top (in its first row).

    Level by level, a run's first child becomes the parent.  There are siblings to the
    left as far as the slot in the run allows, and to the right as far as the run's
    length does.
    """
    in_block = W.partitionBy("tree", "block").orderBy("at")
    nodes = nodes.withColumn("block", F.floor(F.col("at") / arity**height)).withColumn("top", F.col("digest"))
    for level in range(height):
        width = arity**level
        place, count = F.floor(F.col("at") / width), F.ceil(F.col("nodes") / width)
        slot = place % arity
        length = F.least(F.lit(arity), count - place + slot)
        # concat_ws leaves out what is masked.
        left = F.concat_ws("", *[F.when(slot >= i, F.lag("top", i * width).over(in_block)) for i in reversed(range(1, arity))])
        right = F.concat_ws("", *[F.when(slot + i < length, F.lead("top", i * width).over(in_block)) for i in range(1, arity)])
        parent = F.when(count == 1, F.col("top")).otherwise(F.sha2(F.concat("top", right), 256))
        nodes = nodes.withColumns({
            f"run{level}": F.when((F.col("at") % width == 0) & (count > 1), F.struct(left.alias("left"), right.alias("right"))),
            "top": F.when(F.col("at") % (width * arity) == 0, parent),
        })
    # Each leaf takes its siblings from the first row of its ancestor.
    upto = in_block.rowsBetween(W.unboundedPreceding, 0)
    runs = [f"run{level}" for level in range(height)]
    nodes = nodes.select("*", *[F.last(r, ignorenulls=True).over(upto).alias(f"own_{r}") for r in runs])
    own = F.array(*[f"own_{r}" for r in runs]).cast(PATH)
    return nodes.withColumn("path", F.filter(own, lambda r: r.isNotNull())).drop(*runs, *[f"own_{r}" for r in runs])


def _tops(nodes: DataFrame, arity: int, height: int) -> DataFrame:
    """The tops of all blocks, as the nodes of the next table."""
    span = arity**height
    return _climbed(nodes.select("tree", "at", "nodes", "digest"), arity, height).where(F.col("at") % span == 0).select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("nodes") / span).alias("nodes"), F.col("top").alias("digest"))


def _tiers(leaves: DataFrame, arity: int, folder: str) -> list[tuple[DataFrame, int]]:
    """The leaves, the tops of their blocks, the tops of those and so on, up to one node a tree; each with its blocks' height."""
    tiers = []
    nodes = leaves
    while True:
        most, height = nodes.agg(F.max("nodes")).first()[0] or 0, 0
        while arity**height < most and arity ** (height + 1) <= BLOCK:
            height += 1
        tiers.append((nodes, height))
        if most <= 1:
            return tiers
        nodes = _written(_tops(nodes, arity, height), f"{folder}/{len(tiers)}")


def _handed_down(tiers: list[tuple[DataFrame, int]], top: DataFrame, arity: int, folder: str) -> DataFrame:
    """The leaves with their whole `path`, and with the columns of `top` (tree, path and more) of their tree."""
    above = top.withColumn("at", F.lit(0).cast("bigint"))
    for i, (nodes, height) in reversed(list(enumerate(tiers))):
        upper = above.withColumnsRenamed({"tree": "of_tree", "at": "of_block", "path": "further"})
        above = _climbed(nodes, arity, height).join(
            upper, (F.col("tree") == F.col("of_tree")) & (F.col("block") == F.col("of_block"))
        ).withColumn("path", F.concat("path", "further")).drop("of_tree", "of_block", "further", "block", "top", "nodes")
        if i:
            above = _written(above.drop("digest"), f"{folder}/paths{i}")
    return above


def manifest(rows: DataFrame, key: str = "doc_id", group: str = "lang", leaf: str = "leaf", also: Sequence[str] = (), arity: int = 2) -> DataFrame:
    """(key, *also, leaf, subroot, root, path) for each row.

    `leaf` is the column with the rows' digests.  Rows are in order of `key`, null first,
    within their `group`; rows with equal keys are in order of their digests.  Groups
    are in code-point order, null first.  `path` holds the siblings on every level, those to
    the `left` and to the `right`, from the leaf up to the root.
    """
    folder = fresh_folder(rows.sparkSession, "manifest")
    tree = F.struct(rows[group].isNotNull().alias("named"), rows[group].alias("name"))
    leaves = _written(
        rows.select(tree.alias("tree"), rows[leaf].alias("digest"), F.struct(rows[key], *[rows[c] for c in also]).alias("row"), rows[key].alias("key"))
        .withColumn("serial", F.monotonically_increasing_id()).withColumnRenamed("serial", "read"), f"{folder}/leaves")
    # Equal rows may be told apart by any number: they have equal digests.
    leaves = _numbered(leaves, ["key", "digest", "read"], f"{folder}/in_order").drop("key", "read")
    tiers = _tiers(leaves, arity, f"{folder}/tiers")

    subroots = tiers[-1][0].select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "digest")
    subroots = _numbered(subroots, ["group"], f"{folder}/subroots")
    upper = _tiers(subroots, arity, f"{folder}/upper")
    root = upper[-1][0].select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    groups = _handed_down(upper, root, arity, f"{folder}/upper").select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    groups = _written(groups, f"{folder}/groups")
    return _handed_down(tiers, groups, arity, f"{folder}/tiers").select(
        "row.*", F.col("digest").alias("leaf"), "subroot", "root", "path")
