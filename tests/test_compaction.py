"""Compaction of a lifecycle version log."""

from __future__ import annotations

import pytest

from flow_tables import ts
from flowmetrics.streaming import compaction

SCHEMA = "version long, project_key string, ticket_id string, timestamp_start timestamp, timestamp_end timestamp, written_at timestamp"


def _log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.select(*[f.split()[0] for f in SCHEMA.split(", ")]).collect()), key=repr)


OLD = (1, "P", "1", ts("2024-01-01"), ts("2024-01-02"), ts("2024-02-09"))  # written again late
NEW = (2, "P", "1", ts("2024-01-03"), None, ts("2024-02-02"))
TWICE = [(5, "P", "2", None, None, ts("2024-02-03 10:00")), (5, "P", "2", ts("2024-01-05"), None, ts("2024-02-03 10:05"))]


def test_highest_version_then_latest_copy(spark, tmp_path):
    log = _log(spark, [OLD, NEW, NEW, *TWICE])
    assert _rows(compaction.newest_rows(log)) == _rows(_log(spark, [NEW, TWICE[1]]))
    first = compaction.compact(log, str(tmp_path))
    assert _rows(first) == _rows(compaction.compact(first, str(tmp_path / "again"))) == _rows(compaction.compact(log, str(tmp_path)))


def test_readers_switch_to_complete_snapshots_only(spark, tmp_path, monkeypatch):
    out = str(tmp_path)
    log = _log(spark, [OLD, NEW, *TWICE])
    compaction.compact(log, out)
    # The log goes on: a new version, a late copy of an old one, and a new ticket.
    gained = [(7, "P", "1", ts("2024-01-03"), ts("2024-03-01"), ts("2024-03-01")), (4, "P", "2", None, None, ts("2024-03-02")), (8, "Q", "1", None, None, ts("2024-03-03"))]
    longer = _log(spark, [OLD, NEW, *TWICE, *gained])
    want = _rows(compaction.newest_rows(longer))
    assert _rows(compaction.current_rows(longer, out)) == want

    listed, calls = compaction._snapshots, []

    def fail_once_written(*args):
        calls.append(args)
        if len(calls) > 1:
            raise RuntimeError("lost")
        return listed(*args)

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(compaction, "_snapshots", fail_once_written)
        compaction.compact(longer, out)
    assert _rows(compaction.current_rows(longer, out)) == want
    # Rows before the snapshot's end are not needed any more.
    assert _rows(compaction.current_rows(_log(spark, gained), out)) == want
    assert _rows(compaction.compact(longer, out)) == want


def test_empty_log(spark, tmp_path):
    log = _log(spark, [])
    assert compaction.compact(log, str(tmp_path)).count() == 0
    assert _rows(compaction.current_rows(_log(spark, [NEW]), str(tmp_path))) == _rows(_log(spark, [NEW]))
