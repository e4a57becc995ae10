"""Late-hold estimates and idle-item swaps against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from circdesk.operators.ingest import arrived_holds
from circdesk.operators.planning import estimate_late_holds, swap_idle_items
from circdesk.sources.activity import locate_table_lines


def _is_day(key):
    try:
        return bool(dt.datetime.strptime(str(key), "%Y%m%d")) and len(str(key)) == 8
    except ValueError:
        return False


def _estimates(holds, last):
    """(reason, month) -> known, estimate, final, with months as running numbers."""
    number = lambda key: key // 100 * 12 + key % 100
    rows = [(r.inactive_reason, number(r.date_inactive // 100), r.delivered_at.year * 12 + r.delivered_at.month) for r in holds if _is_day(r.date_inactive)]
    first, end, found = min(a for _, _, a in rows), number(last), {}
    for reason in {r for r, _, _ in rows}:
        own = [(m, max(0, a - m), a) for r, m, a in rows if r == reason]
        known = Counter((m, lag) for m, lag, a in own if a <= end)
        reached = lambda m, k: sum(n for (month, lag), n in known.items() if month == m and lag <= k)
        growth = []
        for k in range(end - first + 1):
            months = range(first, end - k)
            lower = sum(reached(m, k) for m in months)
            growth.append(sum(reached(m, k + 1) for m in months) / lower if lower else 1)
        for m in range(first, end + 1):
            if n := reached(m, 10**6):
                found[reason, m] = n, n * math.prod(growth[end - m :]), sum(month == m for month, _, _ in own)
    return found


def test_estimates_of_late_holds(spark, data_dir):
    holds = arrived_holds(locate_table_lines(spark.read.parquet(f"{data_dir}/sf0.001/activity_lines.parquet"))).cache()
    want = _estimates(holds.collect(), 202212)
    got = estimate_late_holds(holds, 202212).collect()
    assert len(got) == len(want) > 0
    for r in got:
        known, estimate, final = want[r.inactive_reason, r.month // 100 * 12 + r.month % 100]
        assert (r.known, r.final) == (known, final) and r.estimate == pytest.approx(estimate) and r.estimate >= known


def test_swaps_are_even_and_as_many_as_can_be(spark):
    # Made-up checkouts: type A is spread evenly, most of B lies at one branch, all of C does, and null is a type.
    chance, rows, types = random.Random(4), [], {}
    for item in range(400):
        kind = chance.choice(["A", "B", "C", None])
        home = {"A": chance.choice("xyz"), "B": chance.choice("xxxxxyz"), "C": "x", None: chance.choice("xy")}[kind]
        types[item] = kind
        rows += [(chance.randint(1, 50) * 10**12, "elsewhere", item), (60 * 10**12 + chance.randint(0, 40), home, item)]
    rows += [(99 * 10**12, "x", item) for item in range(0, 400, 10)] + rows[:50]
    catalog = [*types.items(), *list(types.items())[:20], (9999, "A")]
    plan = swap_idle_items(
        spark.createDataFrame(rows, "checkout_ts long, branch string, item_id long"),
        spark.createDataFrame(catalog, "item_id long, item_type string"),
        98 * 10**6,
    ).collect()
    last = {}
    for at, branch, item in rows:
        last[item] = max(last.get(item, (0, "")), (at, branch))
    idle = {item: v for item, v in last.items() if v[0] < 98 * 10**12}
    assert len({r.item_id for r in plan}) == len(plan)
    moved = defaultdict(list)
    for r in plan:
        assert (r.last_checkout, r.from_branch) == idle[r.item_id] and r.item_type == types[r.item_id]
        assert r.to_branch != r.from_branch
        moved[r.item_type].append(r)
    for kind in ("A", "B", "C", None):
        own = {item: v for item, v in idle.items() if types[item] == kind}
        sizes = Counter(branch for _, branch in own.values())
        most = {b: min(n, len(own) - n) for b, n in sizes.items()}
        assert Counter(r.from_branch for r in moved[kind]) == Counter(r.to_branch for r in moved[kind]) == +Counter(most)
        for branch, n in most.items():
            in_order = sorted((at, item) for item, (at, b) in own.items() if b == branch)[:n]
            assert {r.item_id for r in moved[kind] if r.from_branch == branch} == {item for _, item in in_order}
