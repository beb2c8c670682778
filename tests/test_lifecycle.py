"""Ticket lifecycles and cycle time."""

from __future__ import annotations

from flowmetrics.operators import lifecycle as life
from flowmetrics.operators.transitions import normalize_timestamps
from flowmetrics.functions.weeks import elapsed_days
from flow_tables import MINIMAL_BOARD, make_board, make_log, ts


def _lifecycle(spark, rows, board=MINIMAL_BOARD):
    log = normalize_timestamps(make_log(spark, rows))
    return life.cycle_time(log, make_board(spark, board))


def test_lifecycle_with_times(spark):
    rows = [
        ("TICKET-1", "In Progress", "15/09/2023 00:01:00"),
        ("TICKET-1", "Done", "17/09/2023 00:02:00"),
        ("TICKET-2", "In Progress", "16/09/2023 00:01:00"),
        ("TICKET-2", "Done", "20/09/2023 00:02:00"),
    ]
    got = {r.ticket_id: r for r in _lifecycle(spark, rows).collect()}
    assert got["TICKET-1"].timestamp_start == ts("2023-09-15 00:01")
    assert got["TICKET-1"].timestamp_end == ts("2023-09-17 00:02")
    assert got["TICKET-1"].cycletime == 3
    assert got["TICKET-2"].timestamp_start == ts("2023-09-16 00:01")
    assert got["TICKET-2"].timestamp_end == ts("2023-09-20 00:02")
    assert got["TICKET-2"].cycletime == 5


def test_lifecycle_dates_only(spark):
    rows = [
        ("TICKET-1", "In Progress", "15/09/2023"),
        ("TICKET-1", "Done", "17/09/2023"),
        ("TICKET-2", "in progress", "16/09/2023"),
        ("TICKET-2", "DONE", "20/09/2023"),
    ]
    got = {r.ticket_id: r for r in _lifecycle(spark, rows).collect()}
    assert got["TICKET-1"].timestamp_start == ts("2023-09-15")
    assert got["TICKET-2"].timestamp_end == ts("2023-09-20")
    assert got["TICKET-2"].cycletime == 4


def test_reopened_ticket_spans_rework(spark):
    rows = [
        ("T-1", "In Progress", "2024-01-01"),
        ("T-1", "Done", "2024-01-02"),
        ("T-1", "In Progress", "2024-01-03"),
        ("T-1", "Done", "2024-01-05"),
    ]
    (row,) = _lifecycle(spark, rows).collect()
    assert row.cycletime == 4
    reopened = life.reopened_tickets(
        normalize_timestamps(make_log(spark, rows)), make_board(spark, MINIMAL_BOARD)
    ).collect()
    assert [r.ticket_id for r in reopened] == ["T-1"]


def test_done_only_gives_no_row_and_open_has_null_end(spark):
    rows = [
        ("T-DONE", "Done", "2024-01-02"),
        ("T-OPEN", "In Progress", "2024-01-03"),
    ]
    got = {r.ticket_id: r for r in _lifecycle(spark, rows).collect()}
    assert set(got) == {"T-OPEN"}
    assert got["T-OPEN"].timestamp_end is None and got["T-OPEN"].cycletime is None
    log = normalize_timestamps(make_log(spark, rows))
    board = make_board(spark, MINIMAL_BOARD)
    assert [r.ticket_id for r in life.done_without_wip(log, board).collect()] == ["T-DONE"]
    assert [r.ticket_id for r in life.open_tickets(log, board).collect()] == ["T-OPEN"]


def test_elapsed_days_round_up(spark):
    base = ts("2024-01-10")
    cases = [
        ("2024-01-10 00:00:00", 0),
        ("2024-01-10 00:00:00.000001", 1),
        ("2024-01-11 00:00:00", 1),
        ("2024-01-11 00:00:00.000001", 2),
        ("2024-01-09 12:00:00", 0),
        ("2024-01-08 12:00:00", -1),
    ]
    df = spark.createDataFrame([(base, ts(end)) for end, _ in cases], "s timestamp, e timestamp")
    got = [r[0] for r in df.select(elapsed_days("s", "e")).collect()]
    assert got == [want for _, want in cases]


def test_status_in_wip_and_done_gives_zero(spark):
    board = {"WIP": ["VERIFIED"], "DONE": ["VERIFIED"]}
    (row,) = _lifecycle(spark, [("T-1", "Verified", "2024-01-01 10:00:00")], board).collect()
    assert row.cycletime == 0


def test_trailing_space_status_is_not_the_board_status(spark):
    rows = [("T-1", "In Progress", "2024-01-01"), ("T-1", "Done ", "2024-01-02")]
    (row,) = _lifecycle(spark, rows).collect()
    assert row.timestamp_end is None


def test_null_ticket_dropped_and_empty_input(spark):
    rows = [(None, "In Progress", "2024-01-01"), ("T-1", "In Progress", "2024-01-01")]
    assert [r.ticket_id for r in _lifecycle(spark, rows).collect()] == ["T-1"]
    empty = _lifecycle(spark, [])
    assert empty.count() == 0
    assert empty.columns == ["project_key", "ticket_id", "timestamp_start", "timestamp_end", "cycletime"]


def test_repeated_rows_change_nothing(spark):
    rows = [("T-1", "In Progress", "2024-01-01"), ("T-1", "Done", "2024-01-03")]
    once = _lifecycle(spark, rows).collect()
    twice = _lifecycle(spark, rows * 3).collect()
    assert once == twice


def test_lifecycle_summary_counts(spark):
    rows = [
        ("A", "In Progress", "2024-01-02"),
        ("A", "Done", "2024-01-03"),
        ("B", "In Progress", "2024-01-02"),
        ("C", "Done", "2024-01-02"),
        ("D", "Done", "2024-01-01"),
        ("D", "In Progress", "2024-01-05"),
    ]
    log = normalize_timestamps(make_log(spark, rows))
    (row,) = life.lifecycle_summary(log, make_board(spark, MINIMAL_BOARD)).collect()
    assert (row.tickets, row.started, row.finished, row.still_open) == (4, 3, 2, 1)
    assert (row.done_without_wip, row.negative) == (1, 1)


def test_ticket_week_sunday_goes_to_next_monday(spark):
    rows = [("T-1", "In Progress", "2022-12-30"), ("T-1", "Done", "2023-01-01 12:00:00")]
    log = normalize_timestamps(make_log(spark, rows))
    (row,) = life.ticket_week(log, make_board(spark, MINIMAL_BOARD)).collect()
    assert str(row.startdate) == "2023-01-02" and str(row.enddate) == "2023-01-08"
