"""What tells documents apart, whatever ids they carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def identity(key: Column, text: Column) -> Column:
    """A document's key and a digest of its text; in order of keys, null last.

    Keys may be null or repeat, so a decision on a document is matched by both.
    Unlike a row number this is the same at every reading and needs no copy of
    the texts.
    """
    return F.struct(key.isNull().alias("unnamed"), key.alias("key"), F.sha2(text.cast("binary"), 256).alias("digest"))
