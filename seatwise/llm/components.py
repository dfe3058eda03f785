"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.sources.workspace import fresh_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours too.  This ends
    after about log(nodes) rounds with each node linked to the smallest of its
    component.  Each round writes its links to the shared work folder, so a lost
    executor costs no more than the round it was lost in.
    """
    spark = links.sparkSession
    folder = fresh_folder(spark, "components")
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, turn = None, 0
    while True:
        pairs.write.parquet(f"{folder}/{turn}")
        pairs = spark.read.parquet(f"{folder}/{turn}")
        # Sums of hashes tell whether two sets of links differ.
        before, state = state, pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = smaller.union(lowest).distinct()
        turn += 1
