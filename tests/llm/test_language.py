"""Character models against plain interpolated Kneser-Ney smoothing."""

import math
from collections import Counter

import numpy as np
import pytest

from seatwise.llm import language

TEXTS = {
    "en": ["the thing with this other word", "that house and the thin hat", "", "a heath"],
    "de": ["der hund und die katze", "das haus der katze", "12 !?"],
}


def plain(texts):
    """Probability of a character after two others, by dictionaries."""
    three = Counter()
    for word in " ".join(texts).split():
        letters = [0, 0, *[ord(c) for c in word if c.isalpha()], 0]
        if len(letters) > 3:
            three.update([(letters[i - 2] if letters[i - 1] else 0, letters[i - 1], letters[i]) for i in range(2, len(letters))])
    two = Counter(s[1:] for s in three)
    one = Counter(s[1:] for s in two)

    def smooth(counts, lower):
        once, twice = (sum(n == i for n in counts.values()) for i in (1, 2))
        discount = once / (once + 2 * twice) if once else 0.5

        def probability(s):
            same = [n for other, n in counts.items() if other[:-1] == s[:-1]]
            if not same:
                return lower(s[1:])
            return (max(counts[s] - discount, 0) + discount * len(same) * lower(s[1:])) / sum(same)

        return probability

    return smooth(three, smooth(two, smooth(one, lambda s: 1 / 256)))


@pytest.fixture(scope="module")
def counts(spark):
    rows = [(text, lang) for lang, texts in TEXTS.items() for text in texts] + [(None, "en"), ("some text", None)]
    return language.sequence_counts(spark.createDataFrame(rows, "text string, lang string"))


def test_probabilities_equal_plain_smoothing(counts):
    models = language.train(counts)
    letters = [0, *map(ord, "thaedxz")]
    cases = [(a, b, c) for a in letters for b in letters for c in letters if b or not a]
    got = language.log_likelihood(models, np.array([a << 16 | b << 8 | c for a, b, c in cases], np.uint32))
    for i, own in enumerate(models.languages):
        want = plain(TEXTS[own])
        assert np.allclose(got[:, i], [math.log(want(s)) for s in cases], atol=1e-4)


def test_rare_sequences_are_left_to_the_pairs(counts):
    every, some = language.train(counts), language.train(counts, rarest=0.03)
    assert 0 < len(some.log) <= 2 / 0.03 and len(some.log) < len(every.log)
    assert np.array_equal(some.pair, every.pair) and np.array_equal(some.weight, every.weight)
