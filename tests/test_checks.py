"""Integrity checks: clean input gives nothing, every injected defect is found."""

import datetime as dt
from decimal import Decimal


from seatwise.operators import checks
from seatwise.schemas import SCHEMAS
from tests import edge


def test_clean_tables_have_no_violations(spark):
    t = edge.tables(spark)
    assert checks.integrity_summary(t).count() == 0


def test_injected_defects_are_found(spark):
    t = edge.tables(spark)
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up defective rows.
    t["users"] = t["users"].unionByName(spark.createDataFrame(
        [(7, 9, "Ghost", "USER1@example.com", ts), (8, 1, "N" * 151, None, ts)], SCHEMAS["users"]))
    t["tools"] = t["tools"].unionByName(spark.createDataFrame([(6, "chatá", None, "c" * 81)], SCHEMAS["tools"]))
    t["subscriptions"] = t["subscriptions"].unionByName(spark.createDataFrame(
        [(8, 1, 2, None, Decimal("1.00"), 1, dt.date(2024, 1, 1), " active  " + " " * 15)], SCHEMAS["subscriptions"]))
    t["usage_events"] = t["usage_events"].unionByName(t["usage_events"].where("event_id = 1")).unionByName(
        spark.createDataFrame([(99, 42, None, dt.date(2024, 6, 1), None, ts)], SCHEMAS["usage_events"]))
    found = {(r.table_name, r.rule, r.key): r.n_rows for r in checks.duplicate_keys(t).collect()}
    assert found[("users", "email", "USER1@example.com")] == 2
    assert found[("subscriptions", "team_id+tool_id", "1|2")] == 2
    assert found[("usage_events", "event_id", "1")] == 2
    orphans = {(r.table_name, r.rule, r.key) for r in checks.orphan_rows(t).collect()}
    assert ("users", "team_id->teams", "9") in orphans
    assert ("usage_events", "subscription_id->subscriptions", "42") in orphans
    assert not any(r[0] == "usage_events" and r[1] == "user_id->users" for r in orphans)
    invalid = {(r.table_name, r.rule, r.key) for r in checks.invalid_values(t).collect()}
    assert {("users", "width:full_name", "8"), ("users", "null:email", "8"), ("tools", "width:category", "6"),
            ("subscriptions", "width:status", "8"), ("usage_events", "null:user_id", "99"),
            ("usage_events", "null:event_type", "99")} <= invalid
    summary = {(r.check_name, r.table_name, r.rule): (r.n_keys, r.n_rows) for r in checks.integrity_summary(t).collect()}
    assert summary[("duplicate", "usage_events", "event_id")] == (1, 2)
    assert summary[("invalid", "usage_events", "null:event_type")] == (1, 1)
