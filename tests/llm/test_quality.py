"""Sampling that prefers good texts, on made-up rows of two kinds."""

import pytest

from seatwise.llm import quality

GOOD, POOR = "the quiet house by the river ", "the quick #@ house 0x9 by %% "


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, (GOOD if i < 300 else POOR) * (i % 5 + 1)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, None), (None, ""), (7, GOOD)], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, 1) for i in range(50)], "doc_id long, quality int")


def drawn(tables, **options):
    """Selected rows, by whether they are good."""
    rows = quality.resample(*tables, **options).where("selected and doc_id is not null").collect()
    return [{r.doc_id for r in rows if (r.doc_id < 300) == good} for good in (True, False)]


def test_good_texts_are_drawn_more_often_and_poor_ones_too(tables):
    good, poor = drawn(tables, keep=200, temperature=1.0)
    assert len(good) > 1.3 * len(poor) > 0 and abs(len(good) + len(poor) - 200) <= 3
    assert drawn(tables, keep=200, temperature=1.0) == [good, poor]
    other, _ = drawn(tables, keep=200, temperature=1.0, seed=5)
    assert len(other & good) < 0.9 * len(good)


def test_a_low_temperature_leaves_less_to_chance(tables):
    good, poor = drawn(tables, keep=200, temperature=0.01)
    assert len(poor) < 10 < len(good)


def test_shares_and_limits(tables, spark):
    docs, labels = tables
    count = lambda **options: quality.resample(docs, labels, **options).where("selected").count()
    assert count(share=1.0) == docs.count() and count(keep=0) == 0 and count(keep=10**6) == docs.count()
    assert quality.resample(docs.limit(0), labels).collect() == []
    even = quality.resample(docs, labels.limit(0), share=0.5)  # nothing learned: plain sampling
    assert even.where("log_weight <> 0").count() == 0 and abs(even.where("selected").count() - 301) <= 2


def test_weights_do_not_depend_on_neighbouring_rows(tables):
    docs, labels = tables
    ratios = quality.log_ratios(quality.bucket_counts(docs.limit(50)), quality.bucket_counts(docs))
    together = {tuple(r) for r in quality.log_weights(docs.coalesce(1), ratios).collect()}
    assert {tuple(r) for r in quality.log_weights(docs.repartition(7), ratios).collect()} == together
