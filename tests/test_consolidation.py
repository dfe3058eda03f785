"""The kept tools against a plain greedy choice over all users."""

from seatwise.operators import overlaps, usage
from seatwise.plans import jobs
from seatwise.sources.tables import read_table


def test_kept_tools_equal_a_plain_greedy_choice(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    tables = [read_table(spark, root, n) for n in ("subscriptions", "tools", "subscription_seats", "usage_events")]
    idle = {(r.subscription_id, r.user_id) for r in usage.idle_seats(*tables[2:]).collect()}
    active = {}
    for r in usage.seat_pairs(tables[2]).collect():
        if tuple(r) not in idle:
            active.setdefault(r.subscription_id, set()).add(r.user_id)
    groups = {}
    for r in overlaps.overlap_members(*tables[:2]).collect():
        groups.setdefault((r.team_id, r.group_category), []).append(r.subscription_id)
    want = {}
    for members in groups.values():
        want.update({s: (len(active.get(s, ())), None, 0) for s in members})
        left, order = set().union(*[active.get(s, set()) for s in members]), 0
        while left:
            order += 1
            best = min(members, key=lambda s: (-len(active.get(s, set()) & left), s))
            want[best] = (want[best][0], order, len(active[best] & left))
            left -= active[best]
    got = {r.subscription_id: (r.active_users, r.keep_order, r.newly_served) for r in jobs.tool_consolidation(spark, root).collect()}
    assert got == want and any(order == 2 for _, order, _ in want.values())
