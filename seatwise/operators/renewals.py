"""What renewals will charge, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.columns import CANCELLED, as_date, money_total, normalized_status


def term_months(term="billing_term") -> Column:
    """Months that one payment covers: 1 for monthly, 12 for yearly, else null."""
    name = normalized_status(term)
    return F.when(name == "MONTHLY", 1).when(name == "YEARLY", 12)


def renewing(subscriptions: DataFrame, renewals: DataFrame, terms: DataFrame) -> DataFrame:
    """Subscriptions that are not cancelled, with renewal_date and `months` of a term, null where unknown."""
    return (
        subscriptions.where(normalized_status() != F.lit(CANCELLED))
        .join(renewals.select("subscription_id", "renewal_date"), "subscription_id", "left")
        .join(terms.select("subscription_id", term_months().alias("months")), "subscription_id", "left")
    )


def renewal_charges(renewing: DataFrame, idle: DataFrame, first_month, n_months: int = 12) -> DataFrame:
    """Every single charge of the period: subscription_id, team_id, charged_on, charged_cost, wasted_cost.

    A term is charged in advance on the renewal date and every whole term after it, on
    the same day of the month or its last one.  So each month has at most one charge
    of a subscription.  A renewal date in the past sets the later ones.  `idle` is the
    idle report; its waste of a month counts for every month of the term.
    """
    first = as_date(first_month).replace(day=1)
    ahead = (first.year - F.year("renewal_date")) * 12 + first.month - F.month("renewal_date")
    charges = renewing.where("renewal_date is not null and months is not null").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(n_months - 1))).alias("offset"))
    elapsed = ahead + F.col("offset")  # months since the renewal date
    return (
        charges.where((elapsed >= 0) & (elapsed % F.col("months") == 0))
        .join(idle.select("subscription_id", "estimated_wasted_spend"), "subscription_id", "left")
        .select(
            "subscription_id", "team_id", F.add_months("renewal_date", elapsed).alias("charged_on"),
            money_total(F.col("monthly_cost") * F.col("months")).alias("charged_cost"),
            money_total(F.col("estimated_wasted_spend") * F.col("months")).alias("wasted_cost"))
    )


def renewal_cash_plan(charges: DataFrame) -> DataFrame:
    """Charges added up per team and month: renewals, charged_cost, wasted_cost."""
    return charges.groupBy("team_id", F.trunc("charged_on", "month").alias("month")).agg(
        F.count("*").alias("renewals"), money_total(F.sum("charged_cost")).alias("charged_cost"),
        money_total(F.sum("wasted_cost")).alias("wasted_cost"))
