"""Estimates against exact answers over a mid-sized data folder."""

from __future__ import annotations

import pytest

from circdesk.plans import expected_sql as X
from circdesk.plans import jobs
from tests.oracle import duck


@pytest.fixture(scope="module")
def mid(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_items_within_stated_error(spark, mid):
    got = {(r.branch, r.month): (r.checkouts, r.distinct_items) for r in jobs.approx_distinct_items_by_branch(spark, mid).collect()}
    exact = duck(mid).execute(
        "SELECT branch, checkout_ts // 100000000, count(*), count(DISTINCT item_id) FROM checkout_log GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    errors = []
    for branch, month, rows, distinct in exact:
        est_rows, est = got[(branch, month)]
        assert est_rows == rows
        if distinct == 0:
            assert est == 0
        else:
            errors.append(abs(est - distinct) / distinct)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_wait_percentiles_within_rank_error(spark, mid):
    con = duck(mid)
    waits = con.execute(
        "WITH " + X.HOLDS_TABLE_CTE + X.WAIT_DAYS_CTE + " SELECT pickup_library, list(wait ORDER BY wait) FROM waits GROUP BY 1"
    ).fetchall()
    got = {r.pickup_library: r for r in jobs.approx_wait_percentiles(spark, mid).collect()}
    assert set(got) == {b for b, _ in waits}
    for branch, sorted_waits in waits:
        n = len(sorted_waits)
        row = got[branch]
        assert row.holds == n
        slack = max(1, 0.01 * n)
        for value, q in ((row.p50, 0.5), (row.p90, 0.9)):
            assert value in sorted_waits
            lo, hi = sorted_waits.index(value), n - 1 - sorted_waits[::-1].index(value)
            target = q * n
            assert lo - slack <= target <= hi + 1 + slack
