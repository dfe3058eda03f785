"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust a score.

Everything is a projection of built-in functions: one scan, no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.spans import announced, joined, located, merged, replaced, with_more


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(value: Column) -> Column:
    """Remainder of an account number by the mod-97 rule: first four characters last, letters as 10 to 35."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    code = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(
        F.filter(F.split(turned, ""), lambda c: c != ""),
        F.lit(0),
        lambda acc, c: (acc * F.when(code(c) > 9, 100).otherwise(10) + code(c)) % 97,
    )


_PAYING = "card|visa|master|amex|credit|debit|payment"
_CALLING = "phone|tel|call|mobile|fax|cell"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    `pattern` proposes; `valid` confirms; the score is `score`, plus `boost` when
    one of the `words` stands shortly before the match or the list it is in.  Texts
    without the character `needs` are not searched.  `label` stands for it in redacted texts.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    words: str
    label: str
    boost: float = 0.2
    needs: str = ""


# Patterns start with a plain character class, which fails fast on prose. Possessive quantifiers and
# look-behinds let a run of characters be tried only once, from its start (or from the end of the
# previous match), so very long runs cost no more than their length.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.8, "e-?mail|contact|write|address", "[EMAIL]", needs="@"),
    Kind("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), 0.6, "ip|host|server|address|client", "[IP]", needs="."),
    Kind("card", r"[0-9](?<![0-9]{2})(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
         lambda v: F.call_function("luhn_check", _digits(v)), 0.7, _PAYING, "[CARD]"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda v: F.length(_digits(v)).between(9, 15), 0.7, _CALLING, "[PHONE]", needs="+"),
    Kind("iban", r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
         lambda v: _mod97(v) == 1, 0.8, "iban|account|konto|bank", "[IBAN]"),
    # Numbers that run into other digits, which the wider patterns above take as one and then reject.
    Kind("card_number", r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}|[0-9]{3}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
         lambda v: F.call_function("luhn_check", _digits(v)), 0.6, _PAYING, "[CARD]"),
    Kind("phone_number", r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])",
         lambda v: F.lit(True), 0.6, _CALLING, "[PHONE]", needs="+"),
    # Forms that are common for other numbers too: they need a word before them that tells.
    Kind("local_phone", r"[0-9](?<![0-9+.-][0-9])[0-9]{2}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
         lambda v: F.lit(True), 0.3, _CALLING, "[PHONE]", 0.4),
    Kind("national_id", r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social security|national id", "[ID]", 0.4),
)
#: The kinds that count whatever their context; the others need a score of `min_score`.
BASE = ("email", "ip", "card", "phone")


def _proposed(text: Column, kind: Kind) -> Column:
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(F.contains(text, F.lit(kind.needs)), found).otherwise(F.array().cast("array<string>")) if kind.needs else found


def _with_spans(docs: DataFrame, text: str, min_score: float) -> DataFrame:
    """(row, text, pii): every input row as a struct, its text ("" for null) and its spans."""
    content = F.coalesce(docs[text], F.lit(""))
    found = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        content.alias("text"),
        *[_proposed(content, k).alias(k.name) for k in KINDS],
    )

    def spans(rank: int, kind: Kind) -> Column:
        near = lambda m: F.when(m["told"], kind.boost).otherwise(0.0)
        matches = announced(located(F.col("text"), F.col(kind.name), kind.pattern), kind.words)
        confirmed = F.filter(matches, lambda m: kind.valid(m["value"]))
        scored = F.transform(confirmed, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
            m["end"].alias("end"), F.round(F.lit(kind.score) + near(m), 2).alias("score"),
        ))
        return scored if kind.name in BASE else F.filter(scored, lambda s: s["score"] >= min_score)

    base = [spans(i, k) for i, k in enumerate(KINDS) if k.name in BASE]
    more = [spans(i, k) for i, k in enumerate(KINDS) if k.name not in BASE]
    found = found.select("row", "text", F.concat(*base).alias("base"), F.concat(*more).alias("more"))
    return found.select("row", "text", with_more(F.col("base"), F.col("more")).alias("pii"))


def personal_data(docs: DataFrame, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """Add `pii`: array of (start, rank, kind, end, score), ordered by start, then kind.

    Offsets count code points, the end is exclusive.  Matches of one kind do not
    overlap; those of the base kinds may overlap each other, and further kinds
    only add spans where no base span is.  A null or empty text has an empty array.
    All other columns stay as they are; an existing column `pii` is replaced.
    """
    found = _with_spans(docs, text, min_score)
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "pii"], "pii")


def personal_data_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: counts of each base kind, a digest of the base spans, all spans as text."""
    found = personal_data(docs.select(key, text), text)
    base = F.filter(F.col("pii"), lambda s: s["rank"] < len(BASE))
    count = lambda kind: F.size(F.filter(F.col("pii"), lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        key,
        *[count(k).alias(f"n_{k}") for k in BASE],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("pii")).alias("spans"),
        F.aggregate(F.col("pii"), F.lit(0.0), lambda a, s: F.greatest(a, s["score"])).alias("top_score"),
    )


def redact_personal_data(docs: DataFrame, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """Replace every span by its kind's label; overlapping spans become one label.

    Columns and rows stay as they are, null texts stay null.  `n_chars`, where the
    table has it, becomes the new length of the changed texts.
    """
    labels = F.create_map(*[x for k in KINDS for x in (F.lit(k.name), F.lit(k.label))])
    found = _with_spans(docs, text, min_score)
    clean = F.when(F.size("pii") > 0, replaced(F.col("text"), merged(F.col("pii")), lambda kind: labels[kind]))
    redacted = found.select("row", (F.size("pii") > 0).alias("changed"), clean.alias("clean"))

    def column(name: str) -> Column:
        old = F.col("row")[name]
        if name == text:
            return F.when(F.col("changed"), F.col("clean")).otherwise(old).alias(name)
        if name == "n_chars":
            return F.when(F.col("changed"), F.length("clean").cast(docs.schema[name].dataType)).otherwise(old).alias(name)
        return old.alias(name)

    return redacted.select(*[column(c) for c in docs.columns])
