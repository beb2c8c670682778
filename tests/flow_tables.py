"""Helpers that build small boards, logs and times for tests."""

from __future__ import annotations

from datetime import datetime

BOARD_SCHEMA = (
    "board_id bigint, board_name string, project_key string, filter_id bigint, "
    "lane string, status_name string"
)
LOG_SCHEMA = "ticket_id string, project_key string, from_status string, to_status string, changed_at string"


def make_board(spark, lanes: dict[str, list[str]], project: str = "P", board_id: int = 1):
    """A one-board table from ``{lane: [status, ...]}``."""
    rows = [
        (board_id, f"{project} board", project, 100 + board_id, lane, status)
        for lane, names in lanes.items()
        for status in names
    ]
    return spark.createDataFrame(rows, BOARD_SCHEMA)


def make_log(spark, rows, project: str = "P"):
    """A transition log from ``(ticket_id, to_status, changed_at)`` tuples."""
    full = [(t, project, None, s, c) for t, s, c in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)


def ts(text: str) -> datetime:
    """A naive UTC datetime from ``yyyy-mm-dd[ HH:MM[:SS]]``."""
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(text)


MINIMAL_BOARD = {"TODO": ["TODO"], "WIP": ["IN PROGRESS"], "DONE": ["DONE"]}
