"""Adding spans to base ones, against comparing every pair."""

import random

from pyspark.sql import functions as F

from seatwise.llm.spans import with_more

SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def some_spans(draw, n, reach, rank):
    starts = (draw.randrange(reach) for _ in range(n))
    return [(s, rank, "abc"[rank], s + draw.randrange(1, 9)) for s in starts]


def test_only_spans_apart_from_base_ones_are_added(spark):
    draw = random.Random(4)
    rows = [(i, some_spans(draw, i % 7, 60, i % 2), some_spans(draw, i % 5, 60, 2)) for i in range(300)]
    rows.append((300, some_spans(draw, 1500, 30000, 0), some_spans(draw, 1500, 30000, 2)))
    table = spark.createDataFrame(rows, f"id int, base {SPANS}, more {SPANS}")
    got = {r["id"]: [tuple(s) for s in r["every"]] for r in table.select("id", with_more(F.col("base"), F.col("more")).alias("every")).collect()}
    for i, base, more in rows:
        apart = [m for m in more if not any(b[0] < m[3] and m[0] < b[3] for b in base)]
        assert got[i] == sorted(base + apart)
