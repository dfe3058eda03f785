"""Declared schemas of the audit tables and the two change feeds.

Tables are always read with these schemas, never inferred.  Ids are 64-bit,
money is decimal(10,2) in one currency, dates are calendar days and
timestamps are instants (stored in UTC).
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
# Sums and prorated amounts of money.
MONEY_TOTAL = DecimalType(18, 2)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


TEAMS = _schema(
    ("team_id", LongType()),
    ("team_name", StringType()),
    ("created_at", TimestampType()),
)
USERS = _schema(
    ("user_id", LongType()),
    ("team_id", LongType()),
    ("full_name", StringType()),
    ("email", StringType()),
    ("created_at", TimestampType()),
)
TOOLS = _schema(
    ("tool_id", LongType()),
    ("tool_name", StringType()),
    ("vendor", StringType()),
    ("category", StringType()),
)
SUBSCRIPTIONS = _schema(
    ("subscription_id", LongType()),
    ("team_id", LongType()),
    ("tool_id", LongType()),
    ("plan_name", StringType()),
    ("monthly_cost", MONEY),
    ("seats_purchased", IntegerType()),
    ("start_date", DateType()),
    ("status", StringType()),
)
SUBSCRIPTION_SEATS = _schema(
    ("seat_id", LongType()),
    ("subscription_id", LongType()),
    ("user_id", LongType()),
    ("assigned_at", DateType()),
)
USAGE_EVENTS = _schema(
    ("event_id", LongType()),
    ("subscription_id", LongType()),
    ("user_id", LongType()),
    ("event_date", DateType()),
    ("event_type", StringType()),
    ("received_at", TimestampType()),
)
SEAT_REMOVALS = _schema(
    ("removal_id", LongType()),
    ("subscription_id", LongType()),
    ("user_id", LongType()),
    ("requested_at", TimestampType()),
)
SUBSCRIPTION_UPDATES = StructType(
    [StructField("change_id", LongType(), True)]
    + list(SUBSCRIPTIONS.fields)
    + [StructField("changed_at", TimestampType(), True)]
)

SUBSCRIPTION_RENEWALS = _schema(
    ("subscription_id", LongType()),
    ("renewal_date", DateType()),
)
SUBSCRIPTION_TERMS = _schema(
    ("subscription_id", LongType()),
    ("billing_term", StringType()),
)

# The six tables of an audit store, parents before children.
AUDIT_TABLES = (
    "teams",
    "users",
    "tools",
    "subscriptions",
    "subscription_seats",
    "usage_events",
)
# Load order used when writing a store: parents before children.
LOAD_ORDER = (
    "teams",
    "tools",
    "users",
    "subscriptions",
    "subscription_seats",
    "usage_events",
)
FEED_TABLES = ("seat_removals", "subscription_updates")

SCHEMAS = {
    "teams": TEAMS,
    "users": USERS,
    "tools": TOOLS,
    "subscriptions": SUBSCRIPTIONS,
    "subscription_seats": SUBSCRIPTION_SEATS,
    "usage_events": USAGE_EVENTS,
    "seat_removals": SEAT_REMOVALS,
    "subscription_updates": SUBSCRIPTION_UPDATES,
    "subscription_renewals": SUBSCRIPTION_RENEWALS,
    "subscription_terms": SUBSCRIPTION_TERMS,
}

SUBSCRIPTION_COLUMNS = SUBSCRIPTIONS.fieldNames()
EVENT_COLUMNS = USAGE_EVENTS.fieldNames()
SEAT_COLUMNS = SUBSCRIPTION_SEATS.fieldNames()
# A seat is identified by the pair (subscription_id, user_id).
SEAT_KEY = ["subscription_id", "user_id"]
