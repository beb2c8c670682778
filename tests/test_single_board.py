"""The report of one board, its checks and its modes."""

from __future__ import annotations

import os

import pytest

from flow_tables import ts
from flowmetrics.plans.single_board import Board, single_board_report

SCHEMA = "ticket_id string, to_status string, changed_at string"
LOG = [
    ("A-1", "doing", "01/01/2024 09:00:00"),
    ("A-1", "DONE", "2024-01-03T09:00:01"),
    ("B-1", "Doing", "2024-01-02"),
    ("B-1", "Done", "2024-01-16"),
    ("B-2", "Todo", "2024-01-16"),
]


def _report(spark, tmp_path, rows, **options):
    board = options.pop("board", Board())
    tickets, weekly = single_board_report(spark.createDataFrame(rows, SCHEMA), board, str(tmp_path / "out"), **options)
    return [tuple(r) for r in tickets.collect()], [tuple(r)[2:] for r in weekly.collect()]


def test_all_tickets_are_one_flow(spark, tmp_path):
    tickets, weekly = _report(spark, tmp_path, [*LOG, LOG[0], (None, "nonsense", None)])
    assert tickets == [
        ("A-1", ts("2024-01-01 09:00"), ts("2024-01-03 09:00:01"), 3, 3, 3, 1),
        ("B-1", ts("2024-01-02"), ts("2024-01-16"), 14, 14, 14, 1),
    ]
    assert weekly == [(3, 3, 1), (None, None, None), (14, 14, 1)]


def test_every_undefined_status_is_named(spark, tmp_path):
    faulty = [*LOG, ("A-1", "Blocked", "2024-01-01"), ("A-2", "Done ", "2024-01-01"), ("A-2", None, "2024-01-01"), ("A-2", "Done", "soon")]
    with pytest.raises(ValueError, match=r"\[None, 'BLOCKED', 'DONE '\].*'soon'"):
        _report(spark, tmp_path, faulty)
    assert not os.path.exists(tmp_path / "out" / "tickets")
    assert _report(spark, tmp_path, faulty, on_fault="reject") == ([], [])
    lenient = Board(ignore=["blocked", "done "])
    assert len(_report(spark, tmp_path, faulty[:-2], board=lenient)[0]) == 2


def test_open_tickets_can_be_an_error(spark, tmp_path):
    opened = [*LOG, ("C-9", "Doing", "2024-01-05")]
    assert len(_report(spark, tmp_path, opened)[0]) == 2
    with pytest.raises(ValueError, match="C-9"):
        _report(spark, tmp_path, opened, open_tickets="fail")
    assert len(_report(spark, tmp_path, LOG, open_tickets="fail")[0]) == 2
    with pytest.raises(ValueError, match="unknown mode"):
        _report(spark, tmp_path, LOG, open_tickets="maybe")
