"""People entered more than once: found by e-mail address and merged into one account.

Addresses match when they differ only in case or accents; white space counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.columns import text_key


def repeated_accounts(users: DataFrame) -> DataFrame:
    """(user_id, kept_user_id) for every account but the one with the lowest id of each person."""
    keyed = users.where(F.col("email").isNotNull()).select("user_id", text_key("email").alias("_email"))
    people = keyed.groupBy("_email").agg(F.min("user_id").alias("kept_user_id"), F.max("user_id").alias("_last"))
    repeated = people.where(F.col("kept_user_id") < F.col("_last")).select("_email", "kept_user_id")
    return keyed.join(repeated, "_email").where(F.col("user_id") != F.col("kept_user_id")).select("user_id", "kept_user_id")


def without_repeated_accounts(users: DataFrame, repeated: DataFrame) -> DataFrame:
    """The users table with one unchanged row per person."""
    return users.join(repeated.select("user_id"), "user_id", "left_anti").select(*users.columns)


def repointed(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Rows with the user_id of a repeated account replaced by the kept one; all else unchanged."""
    kept = F.coalesce("kept_user_id", "user_id").alias("user_id")
    return rows.join(repeated, "user_id", "left").select(*[kept if c == "user_id" else F.col(c) for c in rows.columns])
