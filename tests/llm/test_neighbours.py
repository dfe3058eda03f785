"""Neighbour search against exhaustive comparison, on random vectors."""

import numpy as np
from pyspark.sql import functions as F

from seatwise.llm import neighbours


def test_most_true_neighbours_are_found(spark):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((1500, 24))
    vectors[10:40] = vectors[9]  # copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2100, [0.0] * 24), (2200, [float("nan")] * 24), (2300, [None] * 24), (2400, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0, block=400).toPandas()
    assert set(found.query_id) == set(range(0, 1500, 100))
    hits = 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(1500), distance)) if i != query][:10]
        own = own.sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and np.allclose(own.score, distance[own.vec_id])
        hits += len(set(own.vec_id) & set(best))
    assert hits >= 0.9 * 150


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r)[:3] for r in neighbours.nearest(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert neighbours.nearest(table.limit(0), F.col("vec_id") == 0).collect() == []


def test_repeated_ids_take_one_rank(spark):
    vectors = np.random.default_rng(5).standard_normal((60, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = sorted(map(tuple, neighbours.nearest(once, F.col("vec_id") == 0).collect()))
    assert len(want) == 10
    for repeated in (rows[:1], rows):
        table = spark.createDataFrame(rows + repeated, "vec_id long, embedding array<double>")
        assert sorted(map(tuple, neighbours.nearest(table, F.col("vec_id") == 0).collect())) == want


def test_a_very_long_query_meets_only_its_own_lines():
    vectors = np.random.default_rng(11).standard_normal((3000, 16))
    index = neighbours.ProjectionIndex(np.arange(3000), vectors)
    hits = 0
    for i in range(20):
        query = vectors[i] * 1000
        true = np.argsort(((vectors - query) ** 2).sum(axis=1))[:10]
        hits += len({found for found, _ in index.search(-1, query, 10)} & set(true))
    assert hits >= 0.98 * 200
