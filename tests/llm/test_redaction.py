"""Merging and replacing of spans against a plain loop."""

import random

from pyspark.sql import functions as F

from seatwise.llm.spans import merged, replaced


def plain(text, spans):
    out, at, i = "", 0, 0
    while i < len(spans):
        start, end, kind = spans[i]
        while i < len(spans) and spans[i][0] < max(end, start + 1):
            end = max(end, spans[i][1])
            i += 1
        out, at = out + text[at:start] + f"[{kind}]", end
    return out + text[at:]


def test_spans_are_replaced_as_by_a_plain_loop(spark):
    draw = random.Random(4)
    rows = []
    for n, size in [(1, 1), (1, 256), (3, 256), (5, 512), (40, 700), (1500, 9000), (1500, 60000)]:
        text = "".join(draw.choice("ab\n é😀") for _ in range(size))
        starts = sorted(draw.randrange(size) for _ in range(n))
        rows.append((text, [(s, min(size, s + draw.randint(1, 12)), draw.choice("xy")) for s in starts]))
    rows.append(("abc" * 300, [(0, 900, "x"), (5, 7, "y"), (899, 900, "y")]))
    docs = spark.createDataFrame(rows, "text string, spans array<struct<start:bigint,end:bigint,kind:string>>")
    label = lambda kind: F.concat(F.lit("["), kind, F.lit("]"))
    got = docs.select(replaced(F.col("text"), merged(F.col("spans")), label).alias("clean")).collect()
    assert [r.clean for r in got] == [plain(*row) for row in rows]


def test_many_findings_in_one_text(spark):
    from seatwise.llm.personal_data import redact_personal_data

    # Addresses made up for the test.
    text = " ".join(f"see a{i}@b.example, or" for i in range(20_000))
    clean = redact_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().text
    assert clean == " ".join(["see [EMAIL], or"] * 20_000)
