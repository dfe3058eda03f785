"""Language of texts by character models with interpolated Kneser-Ney smoothing.

Every language has a model of three-character sequences within words.  All
counts come from the whole training text; Spark adds them up.  The models are
kept side by side in one sorted array of sequences, so a text's sequences are
looked up once for all languages.  The language with the lowest cross-entropy
per character wins.

A character is known by the low byte of its code point, which keeps the letters
of an alphabet apart.  That bounds a language to 2**16 pairs.  Of its longer
sequences the model keeps those that make up at least a share `rarest` of its
text, so at most 1 / rarest; others get their probability from the pair they end
in.  With 100 languages and the default of 0.00001, the models take at most 260 MB.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.sources.workspace import fresh_folder

UNDETERMINED = "und"
_AT_ONCE = 1 << 18  # characters


@cache
def _codes() -> np.ndarray:
    """By code point: 0 for what is no letter, else the low byte of the lower-case letter (1 for 0)."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        if (c := chr(point)).isalpha():
            table[point] = ord(c.lower()[0]) & 255 or 1
    return table


def _sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequences, first, letters): three-character sequences of all texts, each text's first, its number of letters.

    A sequence ends in a letter or in the gap after a word, and begins within that word.
    """
    points = np.frombuffer((" ".join(texts) + " ").encode("utf-32-le", "replace"), np.uint32)
    code = _codes()[points].astype(np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts])
    before = np.concatenate([[0], code[:-1]]).astype(np.uint32)
    kept = (code > 0) | (before > 0)
    upto = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])]
    letters = np.concatenate([[0], np.cumsum(code > 0)])[np.concatenate([[0], ends])]
    code = code[kept]
    one = np.concatenate([[0], code[:-1]]).astype(np.uint32)
    two = np.where(one > 0, np.concatenate([[0, 0], code[:-2]])[:len(code)], 0).astype(np.uint32)
    return two << 16 | one << 8 | code, upto, np.diff(letters)


def _portions(texts: list[str]) -> Iterator[range]:
    """Consecutive texts of about _AT_ONCE characters together."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _AT_ONCE or i == len(texts) - 1:
            yield range(first, i + 1)
            first, size = i + 1, 0


def sequence_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, sequence, n) over all texts with a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for own, t in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                by_lang.setdefault(own, []).append(t)
            for own, texts in by_lang.items():
                total = np.zeros(1 << 24, np.int64) if sum(map(len, texts)) > 1 << 24 else None
                parts = [_sequences([texts[i] for i in some])[0] for some in _portions(texts)]
                if total is None:
                    found, n = np.unique(np.concatenate(parts), return_counts=True)
                else:
                    for part in parts:
                        np.add.at(total, part, 1)
                    found = np.flatnonzero(total)
                    n = total[found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own] * len(found), pa.string()), pa.array(found.astype(np.int32)), pa.array(n.astype(np.int64))],
                    ["lang", "sequence", "n"])

    rows = docs.select(docs[lang].cast("string").alias("lang"), docs[text].alias("text")).where("lang is not null and text is not null")
    return rows.mapInArrow(count, "lang string, sequence int, n long").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))


class Models(NamedTuple):
    languages: list[str]
    sequences: np.ndarray  # sorted; those kept for any language
    first: np.ndarray  # where the entries of each sequence begin in the next two
    language: np.ndarray
    log: np.ndarray  # log probability of the sequence's last character in that language
    pair: np.ndarray  # log probability of a character after one other, by language
    weight: np.ndarray  # log weight of `pair` for sequences not kept, by the two characters before
    entropy: np.ndarray  # mean and variance of -log probability in each language's training text


def _discount(once: int, twice: int) -> float:
    return once / (once + 2 * twice) if once else 0.5


def _smoothed(sequences: np.ndarray, n: np.ndarray, contexts: int, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(discounted probability of each sequence, weight of the lower order by context)."""
    context, discount = sequences >> 8, _discount((n == 1).sum(), (n == 2).sum())
    total = np.bincount(context, n, contexts)
    kinds = np.bincount(context, minlength=contexts)
    weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
    return (n - discount) / total[context] + weight[context] * lower, weight


def _pair_probabilities(two: np.ndarray, n_two: np.ndarray) -> np.ndarray:
    """Probability of every pair's second character after the first. `n_two`: in how many contexts a pair occurs."""
    one, n_one = np.unique(two & 0xFF, return_counts=True)
    single = np.full(256, 1 / 256)
    single[one], rest = _smoothed(one, n_one, 1, single[one])
    single[np.setdiff1d(np.arange(256), one)] *= rest[0]
    known, rest = _smoothed(two, n_two, 256, single[two & 0xFF])
    dense = (rest[:, None] * single[None, :]).ravel()
    dense[two] = known
    return dense


def train(counts: DataFrame, rarest: float = 1e-5) -> Models:
    """Models of all languages from their sequence counts.

    Spark reduces the counts to what a model needs: per language one row of totals, at
    most 2**16 pairs and as many contexts, and at most 1 / `rarest` sequences.
    """
    spark = counts.sparkSession
    path = f"{fresh_folder(spark, 'language')}/counts"
    counts.write.parquet(path)
    counts = spark.read.parquet(path)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"), F.count_if(F.expr("n = 1")).alias("once"), F.count_if(F.expr("n = 2")).alias("twice"))
    by_lang = lambda rows: dict(iter(rows.toPandas().groupby("lang")))
    pairs = by_lang(counts.groupBy("lang", F.expr("sequence & 65535").alias("two")).agg(F.count("*").alias("n")))
    contexts = by_lang(counts.groupBy("lang", F.shiftright("sequence", 8).alias("context")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")))
    frequent = by_lang(counts.join(F.broadcast(totals), "lang").where(F.col("n") >= rarest * F.col("total")).select("lang", "sequence", "n"))
    discounts = {r["lang"]: _discount(r["once"], r["twice"]) for r in totals.collect()}

    languages = sorted(discounts)
    kept, logs, pair, weight = [np.zeros(0, np.int64)], [np.zeros(0)], [], []
    for own in languages:
        dense = _pair_probabilities(pairs[own]["two"].to_numpy(), pairs[own]["n"].to_numpy())
        total, rest, context = np.ones(1 << 16), np.ones(1 << 16), contexts[own]
        total[context["context"]] = context["n"]
        rest[context["context"]] = discounts[own] * context["kinds"] / context["n"]
        if own in frequent:
            three, n = frequent[own]["sequence"].to_numpy(), frequent[own]["n"].to_numpy()
            kept.append(three.astype(np.int64) * len(languages) + len(pair))
            logs.append(np.log((n - discounts[own]) / total[three >> 8] + rest[three >> 8] * dense[three & 0xFFFF]))
        pair.append(np.log(dense))
        weight.append(np.log(rest))
    entries = np.concatenate(kept)
    order = np.argsort(entries)
    sequence, language = np.divmod(entries[order], max(1, len(languages)))
    sequences, first = np.unique(sequence, return_index=True)
    columns = lambda x: np.array(x, np.float32).reshape(len(languages), 1 << 16).T.copy()
    models = Models(languages, sequences.astype(np.uint32), np.append(first, len(sequence)), language.astype(np.int32),
                    np.concatenate(logs)[order].astype(np.float32), columns(pair), columns(weight), np.zeros((0, 2)))
    return models._replace(entropy=_entropy(counts, models))


def _entropy(counts: DataFrame, models: Models) -> np.ndarray:
    """Mean and variance of -log probability over each language's training text."""
    shared = counts.sparkSession.sparkContext.broadcast(models)

    def surprise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models: Models = shared.value
        place = {own: i for i, own in enumerate(models.languages)}
        for batch in batches:
            own = np.array([place[name] for name in batch[0].to_pylist()], np.int64)
            bits = -log_likelihood(models, batch[1].to_numpy().astype(np.uint32))[np.arange(len(own)), own].astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch[0], batch[2], pa.array(bits)], ["lang", "n", "x"])

    found = counts.select("lang", "sequence", "n").mapInArrow(surprise, "lang string, n long, x double").groupBy("lang").agg(
        (F.sum(F.expr("n * x")) / F.sum("n")).alias("mean"), (F.sum(F.expr("n * x * x")) / F.sum("n")).alias("square"))
    rows = {r["lang"]: (r["mean"], max(0.0, r["square"] - r["mean"] ** 2)) for r in found.collect()}
    return np.array([rows[own] for own in models.languages]).reshape(-1, 2)


def log_likelihood(models: Models, sequences: np.ndarray) -> np.ndarray:
    """Log probability of each sequence's last character after the two before it, in every language."""
    logs = models.weight[sequences >> 8]
    logs += models.pair[sequences & 0xFFFF]
    if len(models.sequences):
        place = np.minimum(np.searchsorted(models.sequences, sequences), len(models.sequences) - 1)
        rows = np.flatnonzero(models.sequences[place] == sequences)
        first = models.first[place[rows]]
        n = models.first[place[rows] + 1] - first
        entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        logs[np.repeat(rows, n), models.language[entry]] = models.log[entry]
    return logs


def identify(docs: DataFrame, models: Models, key: str = "doc_id", text: str = "text", strictness: float = 8.0) -> DataFrame:
    """(key, lang_pred, score, cross_entropy, reliable) for each row.

    `score` is the language's share of the likelihood.  A text without a letter
    (or null), and any text if no language was learned, is `und` with score 0.
    `reliable` is false if a text's cross-entropy exceeds what its language's
    training text leads to expect, by more than `strictness` standard errors:
    most likely it is in none of the languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models: Models = shared.value
        for batch in batches:
            texts = [t or "" for t in batch[1].to_pylist()]
            for some in _portions(texts):
                sequences, first, letters = _sequences([texts[i] for i in some])
                n = np.diff(first)
                known = (letters > 0) & bool(models.languages)
                best, score, bits, sure = np.zeros(len(n), int), np.zeros(len(n)), np.zeros(len(n)), np.zeros(len(n), bool)
                if known.any():
                    total = np.add.reduceat(log_likelihood(models, sequences), first[:-1][known], axis=0, dtype=np.float64)
                    best[known] = top = total.argmax(axis=1)
                    highest = total.max(axis=1)
                    score[known] = 1 / np.exp(total - highest[:, None]).sum(axis=1)
                    own = -highest / n[known]
                    mean, variance = models.entropy[top].T
                    bits[known], sure[known] = own / math.log(2), own <= mean + strictness * np.sqrt(variance / n[known])
                names = [models.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [batch[0].slice(some.start, len(some)), pa.array(names, pa.string()), pa.array(score), pa.array(bits), pa.array(sure)],
                    [key, "lang_pred", "score", "cross_entropy", "reliable"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key], docs[text]).mapInArrow(
        predict, f"`{key}` {kind}, lang_pred string, score double, cross_entropy double, reliable boolean")
