"""seatwise: seat-utilisation and spend auditing of software subscriptions on Spark.

The library reads a company's teams, users, tool catalogue, subscriptions, seat
assignments and usage log, finds idle seats and the monthly spend they waste,
detects teams paying for several tools of one category, summarises spend, and
moves under-used subscriptions to review.  Every job is a DataFrame plan that
Catalyst optimises; the driver only collects small bounded values (counts, a
maximum id, snapshot manifests, the days an ingest batch covers).
"""

from seatwise.schemas import SCHEMAS, AUDIT_TABLES, FEED_TABLES

__all__ = ["SCHEMAS", "AUDIT_TABLES", "FEED_TABLES"]
