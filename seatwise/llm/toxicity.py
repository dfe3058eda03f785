"""Toxicity of texts: a support vector machine with a subsequence string kernel.

The kernel compares two words by the sequences of three characters they share,
gaps allowed, so an insult with inserted, dropped or spaced-out characters stays
close to the plain one.  Training words come from the sentences of labelled
documents.  The kernel matrix is approximated from landmark words (Nyström), in
whose space the machine is linear.  Its weights are then folded back into one
weight per character sequence: a word is scored by adding up table entries,
without a comparison with any landmark.

A document is scored by its worst words, with the probabilities fitted on the
labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.labelled import labelled_sample
from seatwise.sources.workspace import fresh_folder

BUCKETS = 1 << 17
DECAY = 0.6  # of a match's weight for each character skipped
#: The first and second character's distance to the third: up to two skipped.
_SHAPES = ((2, 1), (3, 1), (3, 2), (4, 1), (4, 2), (4, 3))
_AT_ONCE = 1 << 16  # bytes
_DROPPED = 255


def _letter_table() -> np.ndarray:
    """Bytes as compared: white space 0, lower case, digits that pass for letters as these, no other signs."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    for byte in range(128):
        if not chr(byte).isalnum():
            table[byte] = _DROPPED
    for look, letter in zip(b"013457@", b"oieasta"):
        table[look] = letter
    table[[9, 10, 11, 12, 13, 32]] = 0
    return table


_LETTERS = _letter_table()


def _characters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(characters, ends): all texts' words with one 0 after each and before the first; where each text ends.

    Single letters with spaces between them are put together as a word.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    code = _LETTERS[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    code[accented] += 32  # capital letters with accents
    edges = np.cumsum([0] + [len(t) + 1 for t in texts])
    edge = np.zeros(len(code), bool)
    edge[edges] = True
    kept = code != _DROPPED
    position = np.cumsum(kept) - 1
    edges, code, edge = position[edges], code[kept], edge[kept]

    gap = np.flatnonzero(code == 0)
    length = np.diff(gap) - 1
    single = np.zeros(len(gap), bool)
    single[1:-1] = (length[:-1] == 1) & (length[1:] == 1)
    kept = np.ones(len(code), bool)
    kept[gap[single & ~edge[gap]]] = False
    kept[gap[1:][(length == 0) & ~edge[gap[1:]]]] = False
    position = np.cumsum(kept) - 1
    return code[kept], position[edges]


def _matches(code: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each shape: where its last character is, the bucket of its characters, its weight."""
    wide = code.astype(np.uint32)
    place = np.arange(len(code), dtype=np.int32)
    gap = np.maximum.accumulate(np.where(code == 0, place, 0))
    within = place - np.concatenate([[0], gap[:-1]])  # characters since the word began, its gap included
    for first, second in _SHAPES:
        last = np.flatnonzero(within >= first)
        key = wide[last - first] << 16 | wide[last - second] << 8 | wide[last]
        yield last, (key * np.uint32(2654435761)) >> np.uint32(15), DECAY ** (first - 2)


def _word_sums(code: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of values over each word and the gap after it."""
    gap = np.flatnonzero(code == 0)
    return np.add.reduceat(values, gap[:-1] + 1) if len(gap) > 1 else np.zeros(0)


def word_scores(code: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each word's kernel-weighted sum, over the norm of the word."""
    total, norm = np.zeros(len(code)), np.zeros(len(code))
    for last, bucket, weight in _matches(code):
        total[last] += weight * weights[bucket]
        norm[last] += weight * weight
    return _word_sums(code, total) / np.sqrt(np.maximum(_word_sums(code, norm), 1e-9))


class Model(NamedTuple):
    weights: np.ndarray  # by bucket
    bias: float
    worst: np.ndarray  # logistic regression on a document's features


def _number(sentence: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(sentence), "big", signed=True)


def _sentence_words(sample: DataFrame) -> DataFrame:
    """(word, toxic, clean): in how many different sentences of toxic and of other documents a word occurs.

    A sentence that copies repeat counts once.
    """
    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for text, label in zip(frame["text"], frame["label"]):
                for sentence in re.split(r"[.!?\n]+", text):
                    code, _ = _characters([sentence.encode()])
                    found += [(w.decode("utf-8", "replace"), _number(sentence), label) for w in set(code.tobytes().split(b"\0")) if w]
            yield pd.DataFrame(found, columns=["word", "sentence", "label"]).astype({"sentence": "int64", "label": "int32"})

    distinct = F.approx_count_distinct
    return sample.select("text", "label").mapInPandas(words, "word string, sentence long, label int").groupBy("word").agg(
        distinct(F.when(F.col("label") == 1, F.col("sentence"))).alias("toxic"),
        distinct(F.when(F.col("label") == 0, F.col("sentence"))).alias("clean"))


def _beyond_chance(words: DataFrame) -> Column:
    """True for words found in toxic sentences more often than chance makes any word of the sample."""
    toxic, clean, n = words.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    usual = (toxic or 0) / max((toxic or 0) + (clean or 0), 1)
    if not 0 < usual < 1:
        return F.lit(True)
    seen = F.col("toxic") + F.col("clean")
    evidence = F.col("toxic") * F.log(F.greatest("toxic", F.lit(1)) / (seen * usual)) + F.col("clean") * F.log(
        F.greatest("clean", F.lit(1)) / (seen * (1 - usual)))
    return evidence > math.log(n)


def _machine(points: np.ndarray, sign: np.ndarray, cost: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton's method."""
    weights = np.zeros(points.shape[1])
    for _ in range(rounds):
        active = sign * (points @ weights) < 1
        own = points[active] * cost[active, None]
        new = np.linalg.solve(own.T @ points[active] + np.eye(len(weights)), own.T @ sign[active])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def fit_words(toxic: list[str], clean: list[str], landmarks: int = 600, cost: float = 20.0) -> tuple[np.ndarray, float]:
    """(weight by bucket, bias) that tell toxic words from clean ones."""
    words = [w.encode() for w in toxic + clean]
    chosen = words[:landmarks // 2] + words[len(toxic):][:landmarks - min(len(toxic), landmarks // 2)]

    def rows(some: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, bucket, share) of all their matches."""
        code, _ = _characters([b"\n".join([w]) for w in some])
        gap = np.flatnonzero(code == 0)
        norm = np.zeros(len(code))
        parts = []
        for last, bucket, weight in _matches(code):
            norm[last] += weight * weight
            parts.append((np.searchsorted(gap, last, "left") - 1, bucket, np.full(len(last), weight)))
        word, bucket, weight = (np.concatenate(p) for p in zip(*parts))
        return word, bucket, weight / np.sqrt(np.maximum(_word_sums(code, norm), 1e-9))[word]

    word, bucket, share = rows(chosen)
    known, place = np.unique(bucket, return_inverse=True)
    basis = np.zeros((len(known) + 1, len(chosen)))  # the last row stands for other buckets
    np.add.at(basis, (place, word), share)

    def compared(some: list[bytes]) -> np.ndarray:
        word, bucket, share = rows(some)
        at = np.minimum(np.searchsorted(known, bucket), len(known) - 1)
        at[known[at] != bucket] = len(known)
        out = np.zeros((len(some), len(chosen)))
        order = np.argsort(word, kind="stable")
        starts = np.flatnonzero(np.diff(word[order], prepend=-1))
        out[word[order][starts]] = np.add.reduceat(basis[at[order]] * share[order, None], starts, axis=0)
        return out

    values, vectors = np.linalg.eigh(compared(chosen))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    points = np.concatenate([compared(words[i:i + 500]) @ root for i in range(0, len(words), 500)])
    points = np.hstack([points, np.ones((len(points), 1))])
    sign = np.where(np.arange(len(words)) < len(toxic), 1.0, -1.0)
    found = _machine(points, sign, np.where(sign > 0, cost * max(1, len(clean) / len(toxic)) ** 0.5, cost))
    weights = np.zeros(BUCKETS, np.float32)
    weights[known] = basis[:-1] @ (root @ found[:-1])
    return weights, float(found[-1])


def _features(scores: np.ndarray) -> list[float]:
    """Of one text: its worst word's score, and how many words are scored as toxic."""
    bad = int((scores > 0).sum())
    return [float(np.clip(scores.max(initial=-2.0), -2, 2)), float(np.log1p(bad)), bad / (len(scores) + 10) ** 0.5]


def _probability(features: np.ndarray, worst: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ worst[1:] + worst[0], -30, 30)))


def _scored(docs: DataFrame, model: Model, key: str, text: str) -> DataFrame:
    """(key, score, features) for each row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        for batch in batches:
            texts = [t or b"" for t in batch[1].cast(pa.binary()).to_pylist()]
            found, first, size = [], 0, 0
            for i, t in enumerate(texts):
                size += len(t)
                if size >= _AT_ONCE or i == len(texts) - 1:
                    code, ends = _characters(texts[first:i + 1])
                    words = word_scores(code, model.weights) + model.bias
                    at = np.searchsorted(np.flatnonzero(code == 0), ends)
                    found += [_features(words[a:b]) for a, b in zip(at, at[1:])]
                    first, size = i + 1, 0
            values = np.array(found).reshape(-1, 3)
            features = pa.array(list(values), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(_probability(values, model.worst)), features], [key, "score", "features"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key], docs[text]).mapInArrow(score, f"`{key}` {kind}, score double, features array<double>")


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    per_class: int = 4000, clean_words: int = 12_000, toxic_words: int = 5000,
) -> Model:
    """Fit on at most `per_class` documents of each label, `clean_words` words of clean ones and `toxic_words` of toxic ones.

    A word is toxic if toxic sentences hold it far more often than clean ones and more
    often than chance explains, however rare it is beside other insults.
    Without toxic examples the model gives every text a score near 0.
    """
    never = Model(np.zeros(BUCKETS, np.float32), -1.0, np.array([-5.0, 0, 0, 0]))
    path = f"{fresh_folder(docs.sparkSession, 'toxicity')}/words"
    sample = labelled_sample(docs, labels, label, key, text, per_class)
    _sentence_words(sample).write.parquet(path)
    words = docs.sparkSession.read.parquet(path)
    telling = (F.col("toxic") >= 3) & (F.col("toxic") >= 4 * F.col("clean")) & _beyond_chance(words)
    toxic = [r[0] for r in words.where(telling).orderBy(F.desc("toxic"), "word").limit(toxic_words).collect()]
    if not toxic:
        return never
    clean = words.where(~telling & (F.col("clean") > 0))
    often = [r[0] for r in clean.orderBy(F.desc("clean"), "word").limit(clean_words // 2).collect()]
    other = [r[0] for r in clean.orderBy(F.xxhash64("word"), "word").limit(clean_words // 2).collect()]
    model = never._replace(**dict(zip(("weights", "bias"), fit_words(toxic, list(dict.fromkeys(often + other))))))

    seen = _scored(sample, model, "key", "text").join(F.broadcast(sample.select("key", "label")), "key").select("features", "label").toPandas()
    features = np.hstack([np.ones((len(seen), 1)), np.stack(seen["features"])])
    is_toxic = seen["label"].to_numpy() == 1
    share = labels.where(F.col(label).isNotNull()).agg(F.avg(F.col(label).cast("double"))).first()[0]
    cost = np.where(is_toxic, share / max(is_toxic.sum(), 1), (1 - share) / max((~is_toxic).sum(), 1)) * len(seen)
    worst = np.zeros(4)
    for _ in range(30):  # logistic regression by Newton's method
        p = _probability(features[:, 1:], worst)
        bend = features * (cost * p * (1 - p))[:, None]
        worst = worst + np.linalg.solve(bend.T @ features + 0.1 * np.eye(4), features.T @ (cost * (is_toxic - p)) - 0.1 * worst)
    return model._replace(worst=worst)


def score_toxicity(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", threshold: float = 0.3) -> DataFrame:
    """(key, score, predicted) for each row; null and empty texts are scored as texts without words."""
    return _scored(docs, model, key, text).select(key, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
