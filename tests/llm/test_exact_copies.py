"""Exact copies against plain grouping, with few and with many counters."""

import hashlib

import pytest

from seatwise.llm import exact_copies

ROWS = [(i, "The same TEXT again") for i in range(60)] + [(100, None), (101, ""), (102, "É x"), (103, "é X"), (104, "é x"), (None, ""), (None, "only here")]
ROWS += [(200 + i, f"text {i // 2}") for i in range(40)] + [(59, "the same text AGAIN"), (300, "long " * 50_000), (301, "LONG " * 50_000)]


def docs(spark, rows=ROWS):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id long, text string, digest string, kept string")


@pytest.mark.parametrize("counters", [1, 3, 4096])
def test_groups_equal_plain_grouping(spark, counters):
    groups = {}
    for key, text in ROWS:
        groups.setdefault((text or "").encode().lower(), []).append(key)
    want = sorted(
        (str(key), str(max((k for k in keys if k is not None), default=None)), len(keys), hashlib.sha256(text).hexdigest())
        for text, keys in groups.items() for key in keys)
    found = exact_copies.exact_copies(docs(spark).repartition(3), counters=counters).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(groups) and all(r.doc_id == r.keep_id for r in found if r.kept)


def test_every_frequent_digest_is_named_and_never_too_many(spark):
    rows = [(i, f"often {i % 3}" if i % 2 else f"rare {i}") for i in range(900)]  # three texts hold a sixth each
    digests = exact_copies.text_digests(docs(spark, rows).repartition(5), ["doc_id"])
    named = {bytes(r.digest) for r in exact_copies.frequent_digests(digests, 13).collect()}
    assert len(named) <= 13 and {hashlib.sha256(f"often {i}".encode()).digest() for i in range(3)} <= named


def test_one_row_of_each_text_stays(spark):
    stays = exact_copies.drop_exact_copies(docs(spark), counters=3)
    assert stays.columns == docs(spark).columns
    kept = stays.collect()
    assert len(kept) == len({(t or "").encode().lower() for _, t in ROWS})
    assert 59 in {r.doc_id for r in kept} and 103 not in {r.doc_id for r in kept}


def test_no_rows(spark):
    empty = docs(spark).limit(0)
    assert exact_copies.exact_copies(empty).collect() == [] and exact_copies.drop_exact_copies(empty).collect() == []
