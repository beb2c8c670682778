"""Kanban flow metrics on Spark.

Reads ticket status-change logs (CSV exports, Parquet landings, exported
changelogs and saved issue-search pages), checks statuses against board
definitions, finds when each ticket started and finished, and reports cycle
time percentiles and throughput per ticket (trailing window) and per week
(gap-filled series). Every step is a ``DataFrame -> DataFrame`` function, so
one board or thousands of projects run through the same plan.
"""

from flowmetrics.operators.board import (
    board_lane_conflicts,
    board_status_flags,
    classify_transitions,
    done_transitions,
    known_statuses,
    wip_transitions,
)
from flowmetrics.operators.lifecycle import (
    cycle_time,
    done_without_wip,
    lifecycle_summary,
    negative_cycle_times,
    open_tickets,
    reopened_tickets,
    ticket_end,
    ticket_lifecycle,
    ticket_start,
    ticket_week,
)
from flowmetrics.operators.rolling import rolling_metrics, rolling_throughput
from flowmetrics.operators.transitions import (
    normalize_timestamps,
    timestamp_rejects,
    transition_dedup,
)
from flowmetrics.operators.validation import (
    assert_statuses_defined,
    board_coverage,
    distinct_statuses,
    status_frequency,
    status_gate,
    undefined_statuses,
)
from flowmetrics.operators.weekly import weekly_metrics

__all__ = [
    "assert_statuses_defined",
    "board_coverage",
    "board_lane_conflicts",
    "board_status_flags",
    "classify_transitions",
    "cycle_time",
    "distinct_statuses",
    "done_transitions",
    "done_without_wip",
    "known_statuses",
    "lifecycle_summary",
    "negative_cycle_times",
    "normalize_timestamps",
    "open_tickets",
    "reopened_tickets",
    "rolling_metrics",
    "rolling_throughput",
    "status_frequency",
    "status_gate",
    "ticket_end",
    "ticket_lifecycle",
    "ticket_start",
    "ticket_week",
    "timestamp_rejects",
    "transition_dedup",
    "undefined_statuses",
    "weekly_metrics",
    "wip_transitions",
]
