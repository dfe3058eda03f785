"""Row comparison between a Spark DataFrame and a DuckDB query over the same tables."""

import datetime as dt
import decimal

import duckdb

TABLES = [
    "teams", "users", "tools", "subscriptions", "subscription_seats", "usage_events",
    "seat_removals", "subscription_updates", "subscription_renewals", "subscription_terms",
]


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    return [c[0] for c in cur.description], [tuple(norm(x) for x in r) for r in cur.fetchall()]


def as_multiset(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))
