"""A hand-sized audit data set covering the boundary rules of idle detection.

All rows are made up for the tests.  Audit day 2024-06-30 with 60 idle days,
so the cutoff is 2024-05-01.  Users 1-4 are in team 1, users 5-6 in team 2.
Tools 1-3 (ChatA, ChatB, ChatC) are in category chat, tools 4-5 (DrawA, DrawB)
in design.  Seats are listed as user: ages of their events in days.

| sub | team | tool | cost   | purchased | status       | seats                           |
| 1   | 1    | 2    | 400.00 | 4         | ACTIVE       | 1: 0, 200; 2: 60; 3: 61; 4: -   |
| 2   | 1    | 1    | 100.00 | 3         | ACTIVE       | 1: 5 (EXPORT); 2: -3; 3: 90     |
| 3   | 1    | 3    | 100.01 | 6         | ACTIVE       | 1: -; 2: -; 3: -                |
| 4   | 1    | 4    | 50.00  | 1         | CANCELLED    | 1: 120                          |
| 5   | 1    | 5    | 80.00  | 2         | ACTIVE       | none; one event by user 1, age 1|
| 6   | 2    | 1    | 60.00  | 0         | UNDER_REVIEW | 5: -                            |
| 7   | 2    | 4    | 30.00  | 2         | ACTIVE       | 5: 1; 6: 2                      |
"""

import datetime as dt
from decimal import Decimal

from seatwise.schemas import SCHEMAS

AS_OF = dt.date(2024, 6, 30)
DAYS = 60


def _day(age):
    return AS_OF - dt.timedelta(days=age)


SUBSCRIPTIONS = [
    (1, 1, 2, "Team", Decimal("400.00"), 4, dt.date(2024, 1, 1), "ACTIVE"),
    (2, 1, 1, "Team", Decimal("100.00"), 3, dt.date(2024, 1, 1), "ACTIVE"),
    (3, 1, 3, None, Decimal("100.01"), 6, dt.date(2024, 1, 1), "ACTIVE"),
    (4, 1, 4, "Solo", Decimal("50.00"), 1, dt.date(2024, 1, 1), "CANCELLED"),
    (5, 1, 5, "Team", Decimal("80.00"), 2, dt.date(2024, 1, 1), "ACTIVE"),
    (6, 2, 1, "Team", Decimal("60.00"), 0, dt.date(2024, 1, 1), "UNDER_REVIEW"),
    (7, 2, 4, "Team", Decimal("30.00"), 2, dt.date(2024, 1, 1), "ACTIVE"),
]
SEATS = [
    (1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 1, 4),
    (5, 2, 1), (6, 2, 2), (7, 2, 3),
    (8, 3, 1), (9, 3, 2), (10, 3, 3),
    (11, 4, 1),
    (12, 6, 5),
    (13, 7, 5), (14, 7, 6),
]
EVENTS = [
    (1, 1, 0, "LOGIN"), (1, 1, 200, "LOGIN"), (1, 2, 60, "LOGIN"), (1, 3, 61, "LOGIN"),
    (2, 1, 5, "EXPORT"), (2, 2, -3, "LOGIN"), (2, 3, 90, "LOGIN"),
    (4, 1, 120, "LOGIN"),
    (5, 1, 1, "LOGIN"),
    (7, 5, 1, "LOGIN"), (7, 6, 2, "LOGIN"),
]


def tables(spark):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    teams = [(1, "Growth", ts), (2, "Platform", ts)]
    users = [(u, 1 if u <= 4 else 2, f"User {u}", f"user{u}@example.com", ts) for u in range(1, 7)]
    tools = [
        (1, "ChatA", "V1", "chat"), (2, "ChatB", "V2", "chat"), (3, "ChatC", None, "chat"),
        (4, "DrawA", "V3", "design"), (5, "DrawB", "V4", "design"),
    ]
    seats = [(sid, sub, user, dt.date(2024, 1, 2)) for sid, sub, user in SEATS]
    events = [
        (i + 1, sub, user, _day(age), kind,
         dt.datetime.combine(_day(age), dt.time(12), tzinfo=dt.timezone.utc))
        for i, (sub, user, age, kind) in enumerate(EVENTS)
    ]
    rows = {
        "teams": teams, "users": users, "tools": tools, "subscriptions": SUBSCRIPTIONS,
        "subscription_seats": seats, "usage_events": events,
    }
    return {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
