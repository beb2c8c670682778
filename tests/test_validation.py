"""Board checks and the validation gate."""

from __future__ import annotations

import pytest

from flowmetrics.operators import board as board_ops
from flowmetrics.operators import validation
from flow_tables import make_board, make_log

VALIDATION_BOARD = {
    "TODO": ["Backlog", "To Do"],
    "WIP": ["In Progress", "Review & QA"],
    "DONE": ["Done"],
}
BASE = [("T-1", "Backlog", "2024-01-01"), ("T-1", "In Progress", "2024-01-02"), ("T-1", "Done", "2024-01-03")]


def _log(spark, extra):
    return make_log(spark, BASE + [("T-2", s, "2024-01-04") for s in extra])


def test_undefined_status_named_in_any_case(spark):
    log = _log(spark, ["UndefinedStatus"])
    with pytest.raises(ValueError, match="UNDEFINEDSTATUS"):
        validation.assert_statuses_defined(log, make_board(spark, VALIDATION_BOARD))


def test_all_defined_passes_without_ignore_lane(spark):
    log = _log(spark, ["done", "BACKLOG"])
    validation.assert_statuses_defined(log, make_board(spark, VALIDATION_BOARD))
    (gate,) = validation.status_gate(log, make_board(spark, VALIDATION_BOARD)).collect()
    assert gate.passed and gate.undefined == []


def test_ignored_status_passes(spark):
    board = make_board(spark, {**VALIDATION_BOARD, "IGNORE": ["IgnoredStatus"]})
    validation.assert_statuses_defined(_log(spark, ["IgnoredStatus"]), board)


def test_ignored_and_undefined_names_only_undefined(spark):
    board = make_board(spark, {**VALIDATION_BOARD, "IGNORE": ["IgnoredStatus"]})
    log = _log(spark, ["IgnoredStatus", "ReallyUndefined"])
    with pytest.raises(ValueError) as err:
        validation.assert_statuses_defined(log, board)
    assert "REALLYUNDEFINED" in str(err.value)
    assert "IGNOREDSTATUS" not in str(err.value)
    (gate,) = validation.status_gate(log, board).collect()
    assert not gate.passed and gate.undefined == ["REALLYUNDEFINED"]


def test_trailing_space_and_null_status_are_undefined(spark):
    log = _log(spark, ["Done ", None])
    got = {r.status for r in validation.undefined_statuses(log, make_board(spark, VALIDATION_BOARD)).collect()}
    assert got == {"DONE ", None}


def test_board_flags_dedupe_and_conflicts(spark):
    board = make_board(spark, {"WIP": ["Verified", "in review", "In Review"], "DONE": ["Verified"]})
    flags = {r.status: (r.is_wip, r.is_done) for r in board_ops.board_status_flags(board).collect()}
    assert flags == {"VERIFIED": (True, True), "IN REVIEW": (True, False)}
    (conflict,) = board_ops.board_lane_conflicts(board).collect()
    assert conflict.status == "VERIFIED" and conflict.lanes == ["DONE", "WIP"]


def test_classification_matches_one_board_row(spark):
    board = make_board(spark, {"WIP": ["In Progress", "IN PROGRESS"], "DONE": ["Done"]})
    log = make_log(spark, [("T-1", "in progress", "2024-01-01"), ("T-1", "Done", "2024-01-02")])
    from flowmetrics.operators.transitions import normalize_timestamps

    flagged = board_ops.classify_transitions(normalize_timestamps(log), board).collect()
    assert len(flagged) == 2
    assert sorted((r.is_wip, r.is_done) for r in flagged) == [(False, True), (True, False)]


def test_board_coverage(spark):
    board = make_board(spark, VALIDATION_BOARD, project="ANL")
    log = _log(spark, [])
    got = {(r.project_key, r.has_board, r.log_rows, r.boards) for r in validation.board_coverage(log, board).collect()}
    assert got == {("P", False, 3, 0), ("ANL", True, 0, 1)}


def test_every_undefined_status_is_named(spark):
    names = [f"UNKNOWN {i:04}" for i in range(1500)]
    with pytest.raises(ValueError) as failure:
        validation.assert_statuses_defined(_log(spark, [*names, None]), make_board(spark, VALIDATION_BOARD))
    assert str(failure.value).removeprefix("Undefined statuses: ").split(", ") == ["P: None", *(f"P: {n}" for n in names)]
