"""Each job against DuckDB SQL that states its result, on the landed tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys). Rows are compared as multisets.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from flowmetrics import jobs
from flowmetrics.reference_sql import ORACLE_SQL

TABLES = ("status_log", "changelog_rows", "issue_pages", "lifecycle_versions", "boards", "saved_filters")

JOBS = {
    "normalize_timestamps": jobs.normalize_timestamps_job,
    "timestamp_rejects": jobs.timestamp_rejects_job,
    "transition_dedup": jobs.transition_dedup_job,
    "transition_csv_scan": jobs.transition_csv_scan,
    "transition_export": jobs.transition_export,
    "classify_transitions": jobs.classify_transitions,
    "wip_transitions": jobs.wip_transitions,
    "done_transitions": jobs.done_transitions,
    "ticket_start": jobs.ticket_start,
    "ticket_end": jobs.ticket_end,
    "ticket_lifecycle": jobs.ticket_lifecycle,
    "cycle_time": jobs.cycle_time,
    "open_tickets": jobs.open_tickets,
    "done_without_wip": jobs.done_without_wip,
    "negative_cycle_times": jobs.negative_cycle_times,
    "reopened_tickets": jobs.reopened_tickets,
    "ticket_week": jobs.ticket_week,
    "lifecycle_summary": jobs.lifecycle_summary,
    "rolling_metrics": jobs.rolling_metrics_job,
    "rolling_metrics_portfolio": jobs.rolling_metrics_portfolio,
    "rolling_metrics_lookback_14": jobs.rolling_metrics_lookback_14,
    "rolling_throughput": jobs.rolling_throughput_job,
    "ticket_report": jobs.ticket_report,
    "flow_metrics_report": jobs.flow_metrics_report,
    "issue_flow_report": jobs.issue_flow_report,
    "changelog_flow_report": jobs.changelog_flow_report,
    "board_weekly_metrics": jobs.board_weekly_metrics,
    "cycle_time_percentiles_by_project": jobs.cycle_time_percentiles_by_project,
    "cycle_time_histogram": jobs.cycle_time_histogram,
    "cycle_time_scatter": jobs.cycle_time_scatter,
    "weekly_metrics": jobs.weekly_metrics_job,
    "weekly_report": jobs.weekly_report,
    "weekly_metrics_portfolio": jobs.weekly_metrics_portfolio,
    "weekly_metrics_monday": jobs.weekly_metrics_monday,
    "weekly_metrics_offset_tz": jobs.weekly_metrics_offset_tz,
    "weekly_throughput": jobs.weekly_throughput,
    "weekly_metrics_observed": jobs.weekly_metrics_observed,
    "throughput_histogram": jobs.throughput_histogram,
    "week_spine": jobs.week_spine,
    "series_bounds": jobs.series_bounds,
    "weekly_metrics_by_issue_type": jobs.weekly_metrics_by_issue_type,
    "distinct_statuses": jobs.distinct_statuses,
    "known_statuses": jobs.known_statuses,
    "undefined_statuses": jobs.undefined_statuses,
    "status_gate": jobs.status_gate,
    "board_status_flags": jobs.board_status_flags,
    "board_lane_conflicts": jobs.board_lane_conflicts,
    "status_frequency": jobs.status_frequency,
    "board_coverage": jobs.board_coverage,
    "issue_scan": jobs.issue_scan,
    "issue_scope": jobs.issue_scope_job,
    "flatten_changelog": jobs.flatten_changelog,
    "changelog_extract": jobs.changelog_extract,
    "issue_page_repeats": jobs.issue_page_repeats,
    "changelog_export_load": jobs.changelog_export_load,
    "transition_ingest": jobs.transition_ingest,
    "issue_weekly_report": jobs.issue_weekly_report,
    "changelog_ticket_report": jobs.changelog_ticket_report,
    "single_board_report": jobs.single_board_report,
    "lead_time_report": jobs.lead_time_report,
    "lifecycle_compaction": jobs.lifecycle_compaction,
    "time_in_status": jobs.time_in_status,
    "cumulative_flow": jobs.cumulative_flow,
    "aging_work": jobs.aging_work,
    "history_breaks": jobs.history_breaks,
    "weekly_report_revisions": jobs.weekly_report_revisions,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    if request.param == "odd":
        return os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(
            os.path.join(data_root, "odd")
        ) else os.path.join(data_root, "odd")
    return os.path.join(data_root, request.param)


def test_every_stated_query_has_a_job():
    assert set(ORACLE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, tables, name):
    if not os.path.isdir(tables):
        pytest.skip(f"no tables at {tables}")
    df = JOBS[name](spark, tables)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = _duck(tables).execute(ORACLE_SQL[name])
    cols = [d[0] for d in res.description]
    want = Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert df.columns == cols
    assert got == want
