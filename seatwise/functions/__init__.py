"""Column expressions shared by the audit operators (all JVM-side built-ins)."""

from seatwise.functions.columns import (
    DEFAULT_AS_OF,
    DEFAULT_DAYS,
    as_date,
    category_key,
    cutoff_date,
    has_status,
    money_total,
    normalized_status,
    prorated_amount,
    text_key,
    utc_midnight_after,
)

__all__ = [
    "DEFAULT_AS_OF",
    "DEFAULT_DAYS",
    "as_date",
    "category_key",
    "cutoff_date",
    "has_status",
    "money_total",
    "normalized_status",
    "prorated_amount",
    "text_key",
    "utc_midnight_after",
]
