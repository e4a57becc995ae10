"""Physical plans: filters reach the scan, batch filters prune partitions, no Python UDFs."""

from __future__ import annotations

import datetime as dt

from circdesk.operators import reports, retention
from circdesk.operators.joins import small_side
from circdesk.plans.jobs import replay_daily_loads
from circdesk.plans.warehouse import HoldsWarehouse
from circdesk.sources.activity import numbered_table_lines
from tests import golden


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filter_pushed_and_batch_filter_prunes(spark, scratch):
    wh = HoldsWarehouse(spark, scratch + "/wh")
    wh.create()
    wh.load(numbered_table_lines(golden.golden_lines(spark)))
    report_plan = _plan(reports.holds_by_branch(wh.holds(), 20240201, 20240229))
    assert "PushedFilters: [IsNotNull(date_inactive), GreaterThanOrEqual(date_inactive,20240201)" in report_plan
    purge_plan = _plan(retention.select_expired(wh.holds(), 20240301))
    assert "PartitionFilters: [isnotnull(date_inserted" in purge_plan and "(date_inserted" in purge_plan
    for plan in (report_plan, purge_plan):
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_checkout_report_aggregates_before_the_join(spark):
    plan = _plan(reports.checkouts_by_branch(golden.checkouts(spark), golden.items(spark), 20240201, 20240229))
    join_at = plan.find("Join")
    assert join_at > 0 and plan.find("HashAggregate", join_at) > join_at
    assert "EvalPython" not in plan


def test_large_sides_are_never_broadcast(spark):
    # Spark takes the exploded side for as small as the one row that it comes from.
    side = spark.range(1).selectExpr("explode(sequence(1, 1000)) AS id")
    rows = spark.range(10)
    assert "BroadcastHashJoin" in _plan(rows.join(small_side(side, max_rows=1000), "id"))
    assert "BroadcastHashJoin" in _plan(rows.join(side, "id"))
    assert "SortMergeJoin" in _plan(rows.join(small_side(side, max_rows=999), "id"))


def test_a_further_day_of_the_replay_costs_few_jobs(spark, scratch):
    def jobs_for(days: int) -> int:
        # Made-up deliveries, one a day; the second day brings the first one's file again.
        names = [golden.FIRST_NAME, golden.FIRST_NAME, *[f"Holds_activity_for_202403{day:02d}.lst" for day in range(3, days + 1)]]
        delivered = [
            golden.delivery(name, golden.SECOND_FILE + golden.FIRST_FILE[: 2 * k], golden.T0 + dt.timedelta(days=k))
            for k, name in enumerate(names)
        ]
        golden.activity_lines(spark, *delivered).write.parquet(f"{scratch}/{days}/activity_lines.parquet")
        spark.sparkContext.setJobGroup(f"replay-{scratch}-{days}", "replay")
        rows = replay_daily_loads(spark, f"{scratch}/{days}").orderBy("run_date").collect()
        assert [r.deliveries for r in rows] == [1] * days
        assert [(r.inserted, r.ignored, r.rejected) for r in rows[:3]] == [(3, 0, 0), (2, 3, 0), (7, 0, 0)]
        assert rows[-1].table_rows == sum(r.inserted for r in rows)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"replay-{scratch}-{days}"))

    few = jobs_for(4)
    assert jobs_for(8) - few <= 4 * 5
