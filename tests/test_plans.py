"""Plan checks: the physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os

from flowmetrics import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rolling_window_is_partitioned(spark, data_root):
    plan = _plan(jobs.rolling_metrics_job(spark, os.path.join(data_root, "sf0.001")))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = jobs.cycle_time(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "summary" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "IsNotNull(ticket_id)" in plan


def test_board_is_broadcast_not_shuffled(spark, data_root):
    plan = _plan(jobs.classify_transitions(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_no_row_at_a_time_python(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for job in (jobs.weekly_metrics_job, jobs.flow_metrics_report, jobs.ticket_lifecycle):
        plan = _plan(job(spark, d))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
