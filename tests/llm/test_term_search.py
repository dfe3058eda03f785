"""Ranked search against plain scoring of all documents."""

import math
import re
from collections import Counter

import pytest

from seatwise.llm import term_search

TEXTS = [None, "", "--- !", "the cat", "The CAT sat; the cat ran", "catalogue of the cats", "été 42 Été", "x" * 200_000, "cat " * 70_000,
         *["the dog and the cat"] * 15, *[f"word{i % 7} the {'dog ' * (i % 5)}" for i in range(60)]]
ITEMS = [(1, "the cat?"), (2, "DOG dog été"), (3, None), (4, "unheard"), (5, "cat-dog_word3 42"), (2, "word1")]


def terms(text):
    lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain():
    docs = {i: Counter(terms(t)) for i, t in enumerate(TEXTS)}
    n, total = sum(1 for d in docs.values() if d), sum(d.total() for d in docs.values())
    wanted = {}
    for item, text in ITEMS:
        wanted.setdefault(item, set()).update(terms(text))
    for item, own in wanted.items():
        scores = []
        for key, doc in docs.items():
            m = 10 + 90 * doc.total() * n // total
            score = 0
            for term in own & set(doc):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in d for d in docs.values()) + 1)))
                score += weight * (10**9 * doc[term] // (1000 * doc[term] + 8 * m))
            if score > 0:
                scores.append((-score, key))
        yield from ((item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:10], 1))


@pytest.mark.parametrize("max_terms, at_once", [(1_000_000, 1 << 22), (2, 8)])
def test_ranking_equals_plain_scoring(spark, monkeypatch, max_terms, at_once):
    monkeypatch.setattr(term_search, "_SCORES_AT_ONCE", at_once)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n int").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = term_search.rank_documents(docs, items, max_terms=max_terms)
    assert sorted(map(tuple, found.collect())) == sorted(plain())


def test_nothing_to_search_or_to_find(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (None, "b")], "item_id long, text string")
    assert term_search.rank_documents(docs.limit(0), items).collect() == []
    assert term_search.rank_documents(docs, items.limit(0)).collect() == []
    assert term_search.rank_documents(docs, items.where("item_id is null")).select("item_id", "doc_id").collect() == [(None, 1)]
