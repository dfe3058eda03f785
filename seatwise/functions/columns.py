"""Column helpers: status matching, case- and accent-blind keys, dates, money.

All helpers build built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatwise.schemas import MONEY_TOTAL

# Audit date and idle window used when the caller gives none.
DEFAULT_AS_OF = dt.date(2026, 6, 30)
DEFAULT_DAYS = 60

# Collation under which category names, e-mail addresses and tool names
# compare equal when they differ only in case or accents.
CASE_ACCENT_BLIND = "UNICODE_CI_AI"

ACTIVE = "ACTIVE"
UNDER_REVIEW = "UNDER_REVIEW"
CANCELLED = "CANCELLED"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO string and return a date."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def cutoff_date(as_of, days: int) -> dt.date:
    """First day that still counts as recent use: as_of minus days.

    A seat last used on this day is not idle; one last used the day before is.
    The value is a Python date so that the filter reaches the Parquet scan as a
    literal.
    """
    return as_date(as_of) - dt.timedelta(days=int(days))


def utc_midnight_after(day) -> Column:
    """The instant at which the day after `day` begins in UTC."""
    nxt = as_date(day) + dt.timedelta(days=1)
    return F.lit(dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=dt.timezone.utc))


def normalized_status(c="status") -> Column:
    """Status with surrounding white space removed, in upper case (' Active ' -> 'ACTIVE')."""
    return F.upper(F.btrim(_col(c), F.lit(" \t\n\r\f\x0b\u00a0")))


def has_status(value: str, c="status") -> Column:
    """True when the stored status equals `value` ignoring case and surrounding spaces.

    The stored column is compared through a binary expression, not a collation,
    so the rest of the plan keeps Parquet filter pushdown on other columns.
    """
    return normalized_status(c) == F.lit(value)


def category_key(c="category") -> Column:
    """Grouping key under which spellings differing only in case or accents are equal.

    White space still counts.  The key is only used to group and join; reports
    show a stored spelling.
    """
    return F.collate(_col(c), CASE_ACCENT_BLIND)


def text_key(c) -> Column:
    """Case- and accent-blind comparison key for unique text columns (email, tool_name)."""
    return F.collate(_col(c), CASE_ACCENT_BLIND)


def money_total(c) -> Column:
    """A sum of money as decimal(18,2), 0.00 when there was nothing to add."""
    return F.coalesce(_col(c).cast(MONEY_TOTAL), F.lit(0).cast(MONEY_TOTAL))


def prorated_amount(amount, count, denominator) -> Column:
    """amount * count / denominator, exact, rounded to cents with halves away from zero.

    Returns 0.00 when the denominator is 0.  The computation is done on integer
    cents in decimal(38,0): the remainder decides the rounding, and the quotient
    of an exactly divisible value is exact, so no step rounds twice or wraps.
    """
    amount, count, denominator = _col(amount), _col(count), _col(denominator)
    cents = (amount * F.lit(100)).cast("decimal(38,0)")
    numerator = cents * count.cast("decimal(20,0)")
    divisor = denominator.cast("decimal(20,0)")
    remainder = numerator % divisor
    quotient = ((numerator - remainder) / divisor).cast("decimal(38,0)")
    negative = (numerator < 0) != (divisor < 0)
    step = F.when(negative, F.lit(-1)).otherwise(F.lit(1))
    rounded = F.when(
        F.abs(remainder) * 2 >= F.abs(divisor), quotient + step
    ).otherwise(quotient)
    return (
        F.when(divisor == 0, F.lit(0).cast(MONEY_TOTAL))
        .otherwise((rounded / F.lit(100)).cast(MONEY_TOTAL))
    )
