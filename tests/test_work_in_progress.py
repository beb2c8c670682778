"""Cumulative flow, ages of open work, times in a status, and breaks in histories."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from flow_tables import ts
from flowmetrics.operators.history import history_breaks
from flowmetrics.operators.progress import aging_work, cumulative_flow
from flowmetrics.operators.waiting import time_in_status

LIFECYCLES = "project_key string, ticket_id string, timestamp_start timestamp, timestamp_end timestamp, cycletime long"
PAGES = """issue_id long, page_no long, fetched_at timestamp, fields struct<project: string>, changelog struct<histories: array<struct<
    created: string, items: array<struct<field: string, fromString: string, toString: string>>>>>"""
CHANGES = "source string, ticket_id string, from_status string, to_status string, changed_at timestamp"


def test_cumulative_flow(spark):
    rows = [
        ("P", "1", ts("2024-02-28 10:00"), ts("2024-03-01 09:00"), 2),
        ("P", "2", ts("2024-02-28 11:00"), None, None),
        ("P", "3", ts("2024-03-02 11:00"), ts("2024-02-28 12:00"), -2),  # finished before it started
        ("Q", "1", ts("2024-01-01 23:59:59"), None, None),
    ]
    got = sorted(tuple(r) for r in cumulative_flow(spark.createDataFrame(rows, LIFECYCLES)).collect())
    counts = [(2, 0, 2), (2, 0, 2), (2, 1, 1), (3, 2, 1)]
    assert got == [("P", date(2024, 2, 28) + timedelta(days=i), *c) for i, c in enumerate(counts)] + [("Q", date(2024, 1, 1), 1, 0, 1)]


def test_ages_equal_to_the_limit_are_not_overdue(spark):
    rows = [
        ("P", "done", ts("2024-01-01"), ts("2024-01-06"), 5),
        ("P", "five", ts("2024-01-05"), None, None),
        ("P", "six", ts("2024-01-04 23:59:59"), None, None),
        ("Q", "alone", ts("2024-01-09"), None, None),
    ]
    got = {r.ticket_id: (r.age, r.cycletime_p85, r.overdue) for r in aging_work(spark.createDataFrame(rows, LIFECYCLES), F.lit(ts("2024-01-10"))).collect()}
    assert got == {"five": (5, 5, False), "six": (6, 5, True), "alone": (1, None, None)}


def _history(*changes):
    return ([(at, [(field, None, status)]) for at, field, status in changes],)


def test_stays_in_a_status(spark):
    old = _history(("2024-01-01T00:00:00.000+0000", "status", "Old copy"), ("2024-01-02T00:00:00.000+0000", "status", "x"))
    new = _history(
        ("2024-01-02T00:00:00.000+0200", "status", "review"),  # 2 hours before midnight in UTC
        ("2024-01-01T23:00:00.001+0000", "status", "Review"),
        ("2024-01-01T23:00:00.001+0000", "status", None),  # the same instant, later in the log
        ("yesterday", "status", "Lost"),
        ("2024-01-01T23:30:00.000+0000", "Status", "Other field"),
        ("2024-01-02T00:00:00.001+0000", "status", "Done"),
    )
    rows = [
        (1, 0, ts("2024-02-01"), ("WEB",), old),
        (1, 1, ts("2024-02-01"), ("WEB",), new),
        (2, 0, ts("2024-02-01"), (None,), _history(("2024-01-01", "status", "Done"))),
        (3, 0, ts("2024-02-01"), ("WEB",), None),
    ]
    got = {r.status: (r.project_key, r.stays, r.hours_p50, r.hours_p85) for r in time_in_status(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {"REVIEW": ("WEB", 2, 1, 2), None: ("WEB", 1, 1, 1)}


def test_history_breaks(spark):
    day = ts("2024-01-01")

    def change(ticket, start, end, days):
        return ("log", ticket, start, end, day + timedelta(days=days))

    rows = [
        change("fits", "b", "A", 0), change("fits", "a", "B", 0.1), change("fits", "B", "C", 40), change("fits", None, "D", 41),
        change("breaks", None, "A", 0), change("breaks", "B", "C", 0.5), change("breaks", "A", "D", 9), change("breaks", "A", "D", 9),
        change("together", None, "A", 0), change("together", "A", "B", 1), change("together", "B", "C", 1), change("together", "X", "X", 1),
        change("nulls", None, None, 0), change("nulls", "A", None, 1),
    ]
    got = sorted((r.ticket_id, r.from_status, r.to_status, r.left_in) for r in history_breaks(spark.createDataFrame(rows, CHANGES)).collect())
    assert got == [("breaks", "A", "D", ["C"]), ("breaks", "B", "C", ["A"]), ("nulls", "A", None, []), ("together", "X", "X", ["A"])]


def test_history_breaks_across_days_without_ids_or_times(spark):
    """Changes without a ticket id are one ticket, those without a time fit and lead nowhere, and rows may come twice."""
    day = ts("2024-01-01")
    rows = [
        ("log", None, None, "A", day), ("log", None, "A", "B", day + timedelta(days=3)), ("log", None, "A", "C", day + timedelta(days=9)),
        ("log", "T", "X", "Y", None), ("log", "T", "A", "B", day), ("log", "T", "Y", "C", day + timedelta(days=1)),
        ("other", "T", "Q", "B", day + timedelta(days=2)),
    ]
    breaks = history_breaks(spark.createDataFrame(rows * 2, CHANGES))
    got = [(r.source, r.ticket_id, r.from_status, r.to_status, r.left_in) for r in breaks.collect()]
    assert sorted(got, key=repr) == [("log", "T", "Y", "C", ["B"]), ("log", None, "A", "C", ["B"])]


def test_history_breaks_deal_changes_out_once(spark):
    """Grouping by instant and looking back over a day use the same partitions, so changes aren't shuffled again."""
    plan = history_breaks(spark.createDataFrame([], CHANGES))._jdf.queryExecution().executedPlan().toString()
    above_union = plan[: plan.index("Union")]
    assert "Window" in above_union and "Exchange" not in above_union
