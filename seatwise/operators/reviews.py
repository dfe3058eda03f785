"""What came of reviews: kept, cancelled or made cheaper, and what that saves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.columns import CANCELLED, UNDER_REVIEW, normalized_status


def review_outcomes(history: DataFrame) -> DataFrame:
    """One row per review, from the `subscription_history`.

    A review is a longest run of consecutive versions under review.  It ends with the
    version after it, whose status is the outcome.  monthly_saving compares the price
    when the review was opened with the one afterwards, 0.00 for a cancelled
    subscription.  What comes after is null while a review is open.

    Versions meet their neighbours by number; only the first and last versions of
    reviews are then put in order.
    """
    states = history.select(
        "subscription_id", "version", normalized_status().alias("status"), "monthly_cost", "valid_from", "valid_to")
    under_review = states.where(F.col("status") == UNDER_REVIEW)
    earlier = under_review.select("subscription_id", (F.col("version") + 1).alias("version"), F.lit(True).alias("continued"))
    later = states.select(
        "subscription_id", (F.col("version") - 1).alias("version"), F.col("status").alias("next_status"), F.col("monthly_cost").alias("next_cost"))
    key = ["subscription_id", "version"]
    begins = F.col("continued").isNull()
    ends = F.col("next_status").isNull() | (F.col("next_status") != UNDER_REVIEW)
    edges = under_review.join(earlier, key, "left").join(later, key, "left").select(
        "*", begins.alias("begins"), ends.alias("ends")).where("begins or ends")

    last = ["valid_to", "next_status", "next_cost"]
    in_order = Window.partitionBy("subscription_id").orderBy("version")
    runs = edges.select("*", F.lead(F.struct(*last)).over(in_order).alias("following")).where("begins").select(
        "*", F.when(F.col("ends"), F.struct(*last)).otherwise(F.col("following")).alias("end"))
    cost_after = F.when(F.col("end.next_status") == CANCELLED, F.lit(0)).otherwise(F.col("end.next_cost")).cast("decimal(10,2)")
    return runs.select(
        "subscription_id",
        F.col("version").alias("first_version"),
        F.col("valid_from").alias("opened_at"),
        F.col("end.valid_to").alias("closed_at"),
        F.col("end.next_status").alias("outcome"),
        F.col("monthly_cost").alias("cost_before"),
        cost_after.alias("cost_after"),
        (F.col("monthly_cost") - cost_after).cast("decimal(18,2)").alias("monthly_saving"),
    )
