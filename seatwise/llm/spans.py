"""Positions of all regular-expression matches in a text column, from built-in functions only.

Spark returns the matched strings (`regexp_extract_all`) and the pieces between
them (`split`), but no offsets.  Both lists together cover the text, so running
sums of their lengths give every match's position, counted in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 512
_PAGE = 256  # characters


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What `combine` makes of each number and all before it (0 before the first).

    Appending to an array copies it, so results are built within blocks of 512
    elements and combined with those of the blocks before them: the cost stays in
    proportion to the length of the array.
    """
    zero = F.lit(0).cast("bigint")

    def within(values: Column) -> Column:
        return F.aggregate(
            values,
            F.struct(zero.alias("last"), F.array().cast("array<bigint>").alias("all")),
            lambda acc, x: F.struct(
                combine(acc["last"], x).alias("last"),
                F.concat(acc["all"], F.array(combine(acc["last"], x))).alias("all"),
            ),
            lambda acc: acc["all"],
        )

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda i: F.slice(numbers, i, _BLOCK))
    before = F.concat(
        F.array(zero),
        within(F.transform(blocks, lambda b: F.aggregate(b, zero, combine))),
    )
    shifted = F.zip_with(
        blocks,
        F.slice(before, 1, F.size(starts)),
        lambda block, earlier: F.transform(within(block), lambda x: combine(earlier, x)),
    )
    return F.when(F.size(numbers) <= _BLOCK, within(numbers)).otherwise(F.flatten(shifted))


def running_sum(numbers: Column) -> Column:
    """Running totals of an array of numbers."""
    return _running(numbers, lambda total, x: total + x)


def running_max(numbers: Column) -> Column:
    """The largest so far of an array of numbers from 0."""
    return _running(numbers, lambda largest, x: F.greatest(largest, x))


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often `use` mentions it."""
    return F.transform(F.array(value), use)[0]


def merged(spans: Column) -> Column:
    """Overlapping spans as one, with the first one's kind. `spans` are in order of their starts."""
    def parted(every: Column, ends: Column) -> Column:
        """`ends` holds how far the text is covered up to each span. A group begins beyond all before it."""
        begins = lambda i: (i == 0) | (every[i]["start"] >= ends[i - 1])
        firsts = F.filter(every, lambda s, i: begins(i))
        lasts = F.filter(ends, lambda e, i: (i == F.size(ends) - 1) | begins(i + 1))
        return F.zip_with(firsts, lasts, lambda s, end: F.struct(s["start"].alias("start"), end.alias("end"), s["kind"].alias("kind")))

    return named(spans, lambda every: named(running_max(F.transform(every, lambda s: s["end"])), lambda ends: parted(every, ends)))


def replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """The text with `label(kind)` in the place of each span. `spans` are in order and apart.

    Finding a position in a string means walking there from its start, so the text is
    first cut into pages, and only the pages that a piece touches are walked.
    """
    def between(pages: Column, start: Column, end: Column) -> Column:
        page = F.floor(start / _PAGE).cast("int")
        touched = F.slice(pages, page + 1, F.floor(end / _PAGE).cast("int") - page + 1)
        return F.substring(F.array_join(touched, ""), (start - page * _PAGE + 1).cast("int"), (end - start).cast("int"))

    def rebuilt(pages: Column, every: Column) -> Column:
        n = F.size(every)
        end_before = lambda i: F.when(i > 0, every[i - 1]["end"]).otherwise(F.lit(0).cast("bigint"))
        pieces = F.transform(every, lambda s, i: F.concat(between(pages, end_before(i), s["start"]), label(s["kind"])))
        return F.concat(F.array_join(pieces, ""), between(pages, end_before(n), F.length(text).cast("bigint")))

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE}}}"), F.lit(0))
    return named(pages, lambda p: named(spans, lambda every: rebuilt(p, every)))


def located(text: Column, found: Column, pattern: str, context: int = 40) -> Column:
    """Array of (start, end, value, before) for the matches `found` of `pattern` in `text`.

    `found` must be `regexp_extract_all(text, pattern, 0)`.  `before` holds up to
    `context` characters between the previous match and this one.  Texts without
    a match are not split.
    """
    def with_gaps(gaps: Column) -> Column:
        ends = running_sum(F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.length(g) + F.length(m)))
        return F.zip_with(
            F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value")),
            ends,
            lambda m, end: F.struct(
                (end - F.length(m["value"])).alias("start"),
                end.alias("end"),
                m["value"].alias("value"),
                F.right(m["gap"], F.lit(context)).alias("before"),
            ),
        )

    # A one-element transform names the split once, so that it runs once.
    split_once = F.transform(F.array(F.split(text, pattern, -1)), with_gaps)
    nothing = F.array().cast("array<struct<start:bigint,end:bigint,value:string,before:string>>")
    return F.when(F.size(found) > 0, split_once[0]).otherwise(nothing)


#: What stands between two items of a list: signs, and at most one short word such as "or".
_LISTED = r"^[^\p{L}\p{N}]*(?:\p{L}{1,4}[^\p{L}\p{N}]+)?$"


def announced(matches: Column, words: str, context: int = 40) -> Column:
    """The `matches` of `located`, each with `told`: whether one of `words` (a pattern) announces it.

    A word does so within `context` characters before the match, whatever else was
    matched there.  In a list of matches, what announces one item also announces
    those after it, however long the list is.  `context` must not exceed that of
    `located`.
    """
    word = rf"(?i)\b(?:{words})"

    def mark(every: Column, m: Column, i: Column) -> Column:
        """T: a word stands before it. L: it goes on with a list. N: neither."""
        last = F.slice(every, F.greatest(i - context + 1, F.lit(1)), F.least(i, F.lit(context)))
        near = F.filter(last, lambda p: p["end"] > m["start"] - context)
        pieces = F.transform(near, lambda p: F.concat(p["before"], p["value"]))
        text = F.right(F.concat(F.array_join(pieces, ""), m["before"]), F.lit(context))
        return (
            F.when(m["before"].rlike(word), "T")
            .when((i > 0) & (F.length(m["before"]) < context) & text.rlike(word), "T")
            .when(m["before"].rlike(_LISTED), "L")
            .otherwise("N")
        )

    def marked(every: Column) -> Column:
        marks = F.array_join(F.transform(every, lambda m, i: mark(every, m, i)), "")
        told = F.split(F.regexp_replace(marks, r"T|(?!^)\GL", "T"), "")  # \G: right after the last T
        return F.zip_with(every, F.slice(told, F.lit(1), F.size(every)), lambda m, t: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"), (t == "T").alias("told")))

    return F.transform(F.array(matches), marked)[0]  # names the matches once, so that they are located once


def joined(spans: Column) -> Column:
    """`kind:start:end` of every span, comma-joined in the given order."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def with_more(base: Column, more: Column) -> Column:
    """Spans of both arrays in order, without those of `more` that overlap one of `base`.

    One pass from each end of the ordered spans tells every span how far the base
    ones before it reach and where the next one begins.
    """
    beyond = F.lit(1 << 40)  # no text is as long

    def apart(every: Column) -> Column:
        reached = running_max(F.transform(every, lambda e: F.when(e["sure"], e["span"]["end"]).otherwise(0)))
        to_next = running_max(F.transform(F.reverse(every), lambda e: F.when(e["sure"], beyond - e["span"]["start"]).otherwise(0)))
        free = lambda e, i, ends, starts: (ends[i] <= e["span"]["start"]) & (beyond - starts[i] >= e["span"]["end"])
        kept = named(reached, lambda ends: named(F.reverse(to_next), lambda starts: F.filter(
            every, lambda e, i: e["sure"] | free(e, i, ends, starts))))
        return F.transform(kept, lambda e: e["span"])

    marked = lambda spans, sure: F.transform(spans, lambda s: F.struct(s.alias("span"), F.lit(sure).alias("sure")))
    both = F.sort_array(F.concat(marked(base, True), marked(more, False)))
    return F.when(F.size(more) > 0, named(both, apart)).otherwise(F.sort_array(base))
