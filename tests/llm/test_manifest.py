"""Merkle manifest against a tree built in memory, for several widths and block sizes."""

import hashlib

import pytest
from pyspark.sql import functions as F

from seatwise.llm import manifest

ROWS = [(i * 7 % 101, None if i % 10 == 0 else "é" if i % 3 else "a", f"text {i}") for i in range(90)]
ROWS += [(5, "b", "alone"), (None, "a", "no id"), (7, "a", "twice"), (7, "a", "twice"), (8, "a", None)]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes, arity):
    """The root, and for each leaf its siblings on the way up."""
    ways, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for own in run:
                for i in below[own]:
                    ways[i] += "".join(nodes[j] for j in run if j != own)
        nodes, below = [digest(*[nodes[j] for j in run]) for run in runs], [[i for j in run for i in below[j]] for run in runs]
    return nodes[0], ways


def documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    return docs.withColumn("leaf", manifest.row_digest(docs["doc_id"], docs["lang"], docs["text"])).withColumn("tree", F.lit("clash"))


@pytest.mark.parametrize("arity, block", [(2, 4), (2, 1024), (3, 9)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, arity, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    groups = {}
    for row in ROWS:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf(row)))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = [tree([h for _, h in sorted(groups[n])], arity) for n in names]
    root, upper = tree([t[0] for t in trees], arity)
    want = sorted((h, subroot, root, way + above) for n, (subroot, ways), above in zip(names, trees, upper)
                  for (_, h), way in zip(sorted(groups[n]), ways))

    made = manifest.manifest(documents(spark, ROWS).repartition(4), arity=arity)
    got = made.select("leaf", "subroot", "root", manifest.siblings(F.col("path")), manifest.folded_root(F.col("leaf"), F.col("path"))).collect()
    assert sorted(tuple(r)[:4] for r in got) == want and all(r[4] == root for r in got)
    changed = made.select(manifest.folded_root(F.sha2("leaf", 256), F.col("path")).alias("r")).distinct().collect()
    assert root not in {r.r for r in changed}


def test_one_row_is_its_own_root_and_no_row_has_none(spark):
    row = manifest.manifest(documents(spark, [(1, None, "x")])).first()
    assert row.leaf == row.subroot == row.root == leaf((1, None, "x")) and row.path == []
    assert manifest.manifest(documents(spark, [(1, None, "x")]).limit(0)).collect() == []
