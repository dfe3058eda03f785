"""Secrets in texts: fixed patterns, and long tokens that look random rather than named.

Two character Markov models tell random strings from ordinary identifiers.
They are trained on samples the documents label themselves: values assigned to
a credential keyword are random strings, long tokens without digits are
ordinary.  A token is a secret if its log-likelihood ratio is high enough.

Everything is built from Spark functions.  The only data on the driver are the
transition counts, at most 96 x 96 for each of the two models.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.spans import joined, located, with_more

_KEYWORD = "(?i:password|passwd|secret|token|api_?key)"
_ASSIGN = rf"""{_KEYWORD}["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
#: Up to the assigned value.
_ASSIGN_HEAD = rf"""^{_KEYWORD}["']?\x20*[:=]\x20*["']?"""
#: The look-behind lets a run of these characters be tried only from its start.
_TOKEN = r"[A-Za-z0-9+/_=-](?<![A-Za-z0-9+/_=-]{2})[A-Za-z0-9+/_=-]{15,}+"

#: Kind, pattern, shortest value.
BASE = (
    ("assign", _ASSIGN, 12),
    ("access", r"AKIA[A-Z0-9]{14,}+", 18),
    ("hex", r"[0-9a-f]{16,}+", 16),
)
_CODES = 96  # printable ASCII


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches; only texts with a sign of assignment are searched for assigned values."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if kind != "assign":
        return found
    return F.when(F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")), found).otherwise(F.array().cast("array<string>"))


def _value(kind: str, match: Column) -> Column:
    return F.regexp_replace(match, _ASSIGN_HEAD, "") if kind == "assign" else match


def _characters(token: Column) -> Column:
    return F.filter(F.split(token, ""), lambda c: c != "")


def transition_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(random, pair, n): how often two characters follow each other in random and in ordinary samples."""
    content = docs.select(F.coalesce(docs[text], F.lit("")).alias("text"))
    kind, pattern, shortest = BASE[0]
    assigned = F.filter(
        F.transform(_matches(F.col("text"), kind, pattern), lambda m: _value(kind, m)),
        lambda v: F.length(v) >= shortest,
    )
    ordinary = F.filter(_matches(F.col("text"), "token", _TOKEN), lambda t: ~t.rlike("[0-9]"))
    labelled = lambda values, random: F.transform(values, lambda v: F.struct(F.lit(random).alias("random"), v.alias("value")))
    samples = content.select(F.explode(F.concat(labelled(assigned, True), labelled(ordinary, False))).alias("s")).select("s.*")
    letters = samples.select("random", _characters(F.col("value")).alias("c"))
    pairs = F.zip_with(F.slice("c", F.lit(1), F.size("c") - 1), F.slice("c", F.lit(2), F.size("c") - 1), lambda a, b: F.concat(a, b))
    return letters.select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").agg(F.count("*").alias("n"))


def likelihood_ratios(counts: DataFrame, learned: float = 0.5, rare: float = 0.05) -> list[float]:
    """log P(next | previous) under the random model less that under the ordinary one, by character codes.

    The random model is mixed with even odds over 64 characters, so that random
    strings of other alphabets than the samples' still count as random.  `rare`
    is the count an ordinary transition has that no sample shows.
    """
    seen: dict[bool, list[float]] = {True: [0.0] * _CODES**2, False: [0.0] * _CODES**2}
    for row in counts.where("length(pair) = 2").collect():
        a, b = (ord(c) - 32 for c in row["pair"])
        seen[row["random"]][a * _CODES + b] += row["n"]
    ratios = []
    for a in range(_CODES):
        random, ordinary = (seen[k][a * _CODES:(a + 1) * _CODES] for k in (True, False))
        n_random, n_ordinary = sum(random), sum(ordinary)
        for r, o in zip(random, ordinary):
            p = learned * r / n_random + (1 - learned) / 64 if n_random else 1 / 64
            q = (o + rare) / (n_ordinary + rare * _CODES)
            ratios.append(math.log(p / q))
    return ratios


def _randomness(token: Column, ratios: Column) -> Column:
    """Sum of the token's log-likelihood ratios."""
    none = F.lit(-1)
    return F.aggregate(
        F.transform(_characters(token), lambda c: F.ascii(c) - 32),
        F.struct(none.alias("last"), F.lit(0.0).alias("sum")),
        lambda acc, c: F.struct(
            c.alias("last"),
            (acc["sum"] + F.when(acc["last"] == none, 0.0).otherwise(F.get(ratios, acc["last"] * _CODES + c))).alias("sum"),
        ),
        lambda acc: acc["sum"],
    )


def secret_report(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_total: float = 12.0, min_mean: float = 0.5
) -> DataFrame:
    """One row per document: counts of each base kind, a digest of the base spans, all spans as text.

    Tokens of 16 or more characters whose log-likelihood ratio is at least
    `min_total`, and `min_mean` per character, add spans of kind `random` where no
    base span is.  Offsets count code points.  A null or empty text has no spans.
    """
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in likelihood_ratios(transition_counts(docs, text)))), ",").cast("array<double>")
    kinds = [*BASE, ("random", _TOKEN, 16)]
    content = F.coalesce(docs[text], F.lit(""))
    found = docs.select(
        docs[key], content.alias("__text"),
        *[_matches(content, kind, pattern).alias(f"__{kind}") for kind, pattern, _ in kinds],
    )

    def spans(rank: int) -> Column:
        kind, pattern, shortest = kinds[rank]
        matches = located(F.col("__text"), F.col(f"__{kind}"), pattern)
        long_enough = F.filter(matches, lambda m: F.length(_value(kind, m["value"])) >= shortest)
        return F.transform(long_enough, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    # Only texts with a token that passes are searched for its place.
    score = lambda t: _randomness(t, ratios)
    random = F.filter("__random", lambda t: (F.length(t) >= 16) & F.exists(
        F.array(score(t)), lambda s: (s >= min_total) & (s >= min_mean * F.length(t))))
    found = found.withColumn("__kept", random)
    more = F.when(F.size("__kept") > 0, F.filter(
        F.transform(located(F.col("__text"), F.col("__random"), _TOKEN), lambda m: F.when(
            F.array_contains("__kept", m["value"]),
            F.struct(m["start"].alias("start"), F.lit(len(BASE)).alias("rank"), F.lit("random").alias("kind"), m["end"].alias("end")))),
        lambda s: s.isNotNull(),
    )).otherwise(F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>"))
    found = found.select(key, F.concat(*[spans(i) for i in range(len(BASE))]).alias("base"), more.alias("more"))
    found = found.select(key, F.sort_array("base").alias("base"), with_more(F.col("base"), F.col("more")).alias("every"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        key, *[count(k).alias(f"n_{k}") for k, _, _ in BASE],
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("every")).alias("spans"),
        F.size(F.filter("every", lambda s: s["kind"] == "random")).cast("bigint").alias("n_random"),
    )
