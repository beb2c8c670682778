"""Gap-filled weekly series."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from flowmetrics.operators import weekly as wk
from flow_tables import ts

SCHEMA = "project_key string, ticket_id string, timestamp_start timestamp, timestamp_end timestamp, cycletime bigint"


def _finished(spark, rows, project="P"):
    return spark.createDataFrame(
        [(project, f"T{i}", end - timedelta(days=ct), end, ct) for i, (end, ct) in enumerate(rows)],
        SCHEMA,
    )


def _weeks(df, **kw):
    return [
        (str(r.startdate), str(r.enddate), r.cycletime_p50, r.cycletime_p85, r.throughput)
        for r in wk.weekly_metrics(df, **kw).orderBy("startdate").collect()
    ]


def test_basic_week_sunday_joins_following_days(spark):
    df = _finished(spark, [(ts("2023-01-01"), 5), (ts("2023-01-03"), 7), (ts("2023-01-05"), 6)])
    assert _weeks(df) == [("2023-01-02", "2023-01-08", 6, 7, 3)]


def test_gap_week_is_all_null(spark):
    df = _finished(spark, [(ts("2023-01-01"), 5), (ts("2023-01-15"), 7)])
    assert _weeks(df) == [
        ("2023-01-02", "2023-01-08", 5, 5, 1),
        ("2023-01-09", "2023-01-15", None, None, None),
        ("2023-01-16", "2023-01-22", 7, 7, 1),
    ]


def test_columns_and_order(spark):
    df = _finished(spark, [(ts("2023-01-01"), 5)])
    assert wk.weekly_metrics(df).columns == [
        "project_key", "startdate", "enddate", "cycletime_p50", "cycletime_p85", "throughput"
    ]
    assert wk.weekly_metrics(df, by=()).columns == [
        "startdate", "enddate", "cycletime_p50", "cycletime_p85", "throughput"
    ]


def test_new_year_week_counts_every_ticket(spark):
    df = _finished(spark, [(ts("2024-12-31"), 2), (ts("2025-01-02"), 4)])
    assert _weeks(df) == [("2024-12-30", "2025-01-05", 3, 4, 2)]


def test_offset_wall_clock_moves_week(spark):
    end = ts("2023-09-23 22:30")
    df = _finished(spark, [(end, 1)])
    assert _weeks(df)[0][0] == "2023-09-18"
    assert _weeks(df, tz="+02:00")[0][0] == "2023-09-25"


def test_monday_weeks_keep_sunday(spark):
    df = _finished(spark, [(ts("2023-01-01"), 5), (ts("2023-01-03"), 7)])
    assert _weeks(df, week_starts_on="monday") == [
        ("2022-12-26", "2023-01-01", 5, 5, 1),
        ("2023-01-02", "2023-01-08", 7, 7, 1),
    ]


def test_series_are_separate(spark):
    df = _finished(spark, [(ts("2023-01-03"), 1)], "A").unionByName(
        _finished(spark, [(ts("2023-01-24"), 2)], "B")
    )
    got = {(r.project_key, str(r.startdate)) for r in wk.weekly_metrics(df).collect()}
    assert got == {("A", "2023-01-02"), ("B", "2023-01-23")}


def test_throughput_sums_to_finished_tickets(spark):
    rows = [(ts("2024-01-01") + timedelta(hours=13 * i), i % 9) for i in range(200)]
    df = _finished(spark, rows)
    weekly = wk.weekly_metrics(df).collect()
    assert sum(r.throughput or 0 for r in weekly) == 200
    mondays = sorted(r.startdate for r in weekly)
    assert all((b - a) == timedelta(days=7) for a, b in zip(mondays, mondays[1:]))
    assert all(m.weekday() == 0 for m in mondays)


def test_series_bounds_and_histogram(spark):
    df = _finished(spark, [(ts("2023-01-01"), 5), (ts("2023-01-15"), 7), (ts("2023-01-16"), 7)])
    (b,) = wk.series_bounds(df).collect()
    assert (b.first_week, b.last_week, b.weeks, b.empty_weeks) == (
        date(2023, 1, 2), date(2023, 1, 16), 3, 1
    )
    hist = {(r.throughput, r.weeks) for r in wk.throughput_histogram(wk.weekly_metrics(df)).collect()}
    assert hist == {(1, 1), (None, 1), (2, 1)}
    ct = {(r.cycletime, r.tickets) for r in wk.cycle_time_histogram(df).collect()}
    assert ct == {(5, 1), (7, 2)}


def test_whole_history_percentiles(spark):
    df = _finished(spark, [(ts("2023-01-01"), 5), (ts("2023-02-01"), 3)])
    (row,) = wk.cycle_time_percentiles(df).collect()
    assert (row.tickets, row.cycletime_p50, row.cycletime_p85) == (2, 4, 5)


def test_empty_input_gives_empty_series(spark):
    df = spark.createDataFrame([], SCHEMA)
    out = wk.weekly_metrics(df)
    assert out.count() == 0
    assert len(out.columns) == 6


def test_bad_week_start_rejected(spark):
    with pytest.raises(ValueError):
        wk.weekly_metrics(_finished(spark, [(ts("2023-01-01"), 5)]), week_starts_on="friday")
