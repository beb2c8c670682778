"""Trailing-window metrics per finished ticket."""

from __future__ import annotations

import math
from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowmetrics.operators.rolling import rolling_metrics, rolling_throughput
from flow_tables import ts

SCHEMA = "project_key string, ticket_id string, timestamp_start timestamp, timestamp_end timestamp, cycletime bigint"


def _frame(spark, rows, project="P"):
    return spark.createDataFrame(
        [(project, t, end - timedelta(days=1), end, ct) for t, end, ct in rows], SCHEMA
    )


def _metrics(df, **kw):
    return {
        r.ticket_id: (r.median_cycletime, r.p85_cycletime, r.throughput)
        for r in rolling_metrics(df, **kw).collect()
    }


def test_four_tickets(spark):
    rows = [
        ("A", ts("2023-09-15 10:00"), 5),
        ("B", ts("2023-09-17 10:00"), 3),
        ("C", ts("2023-09-19 10:00"), 4),
        ("D", ts("2023-09-20 10:00"), 2),
    ]
    got = _metrics(_frame(spark, rows))
    assert got == {"A": (5, 5, 1), "B": (4, 5, 2), "C": (4, 5, 3), "D": (4, 5, 4)}


def test_frame_closed_at_both_ends_and_ties(spark):
    rows = [
        ("W", ts("2024-03-01"), 1),
        ("X", ts("2024-03-08"), 3),
        ("Y", ts("2024-03-08"), 9),
        ("Z", ts("2024-03-08 00:00:00.000001"), 5),
    ]
    got = _metrics(_frame(spark, rows))
    assert got == {"W": (1, 1, 1), "X": (3, 8, 3), "Y": (3, 8, 3), "Z": (5, 8, 3)}


def test_float_noise_does_not_add_a_day(spark):
    rows = [(f"T{i}", ts("2024-05-01 12:00"), 1) for i in range(6)]
    rows += [("U1", ts("2024-05-01 12:00"), 21), ("U2", ts("2024-05-01 12:00"), 21)]
    got = _metrics(_frame(spark, rows))
    assert {v[1] for v in got.values()} == {20}


def test_open_tickets_skipped_and_projects_apart(spark):
    df = _frame(spark, [("A", ts("2024-01-02"), 2)], "P").unionByName(
        _frame(spark, [("B", ts("2024-01-03"), 4)], "Q")
    )
    open_row = spark.createDataFrame([("P", "O", ts("2024-01-01"), None, None)], SCHEMA)
    got = _metrics(df.unionByName(open_row))
    assert got == {"A": (2, 2, 1), "B": (4, 4, 1)}
    together = _metrics(df, by=())
    assert together == {"A": (2, 2, 1), "B": (3, 4, 2)}


def test_rolling_throughput_matches_metrics(spark):
    rows = [(f"T{i}", ts("2024-01-01") + timedelta(hours=7 * i), i % 5) for i in range(60)]
    df = _frame(spark, rows)
    counts = {r.ticket_id: r.throughput for r in rolling_throughput(df).collect()}
    assert counts == {k: v[2] for k, v in _metrics(df).items()}


def _brute_force(rows, lookback):
    out = {}
    for t, end, _ in rows:
        frame = sorted(c for _, e, c in rows if end - lookback <= e <= end)
        n = len(frame)

        def q(p):
            pos = p * (n - 1)
            lo = int(pos)
            hi = min(lo + 1, n - 1)
            value = frame[lo] + (frame[hi] - frame[lo]) * (pos - lo)
            rounded = round(value, 6)
            return int(-(-rounded // 1))

        out[t] = (q(0.5), q(0.85), n)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.integers(0, 60 * 24 * 40), st.integers(-3, 40)), min_size=1, max_size=40
    ),
    st.sampled_from([7, 14, 2.5]),
)
def test_metrics_equal_brute_force(spark, points, lookback_days):
    base = ts("2024-02-20")
    rows = [(f"T{i}", base + timedelta(minutes=m), c) for i, (m, c) in enumerate(points)]
    want = _brute_force(rows, timedelta(days=lookback_days))
    df = _frame(spark, rows)
    assert _metrics(df, lookback_days=lookback_days) == want


def test_approximate_percentiles_keep_their_rank_bounds(spark):
    rows = [(f"T{i}", ts("2024-01-01") + timedelta(hours=i), i * i % 97) for i in range(300)]
    approx = _metrics(_frame(spark, rows), approx=True)
    assert len(approx) == len(rows)
    for ticket, end, _ in rows:
        frame = sorted(c for _, e, c in rows if end - timedelta(days=7) <= e <= end)
        n = len(frame)
        assert approx[ticket][2] == n
        for q, value in zip((0.5, 0.85), approx[ticket], strict=False):
            low = max(0, math.floor(q * (n - 1) - 0.01 * n))
            high = min(n - 1, math.ceil(q * (n - 1) + 0.01 * n))
            assert frame[low] <= value <= frame[high]


def test_repeated_tickets_and_missing_cycle_times(spark):
    rows = [("A", ts("2024-01-02"), 2), ("A", ts("2024-01-02"), 2), ("B", ts("2024-01-03"), None)]
    got = sorted(tuple(r)[1:2] + tuple(r)[5:] for r in rolling_metrics(_frame(spark, rows)).collect())
    assert got == [("A", 2, 2, 2), ("A", 2, 2, 2), ("B", 2, 2, 3)]
    alone = _metrics(_frame(spark, [("C", ts("2024-01-02"), None)]))
    assert alone == {"C": (None, None, 1)}


def test_empty_table(spark):
    assert _metrics(_frame(spark, [])) == {}


def test_blocks_over_many_batches(spark):
    """Instants and blocks that go on in the next Arrow batch, several series, a null one among them."""
    start = ts("2024-01-01")
    rows = [
        (None if i % 3 == 0 else f"P{i % 3}", f"T{i}", start, start + timedelta(hours=i * i % 900 // 5), None if i % 11 == 0 else i * 7 % 40 - 3)
        for i in range(400)
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.ticket_id: (r.median_cycletime, r.p85_cycletime, r.throughput) for r in rolling_metrics(table).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for series in (None, "P1", "P2"):
        ends = [(t, e, c) for p, t, _, e, c in rows if p == series]
        known = [r for r in ends if r[2] is not None]
        percentiles = _brute_force(known, timedelta(days=7))
        for t, e, c in ends:
            assert got[t][2] == sum(e - timedelta(days=7) <= other <= e for _, other, _ in ends)
            assert c is None or got[t][:2] == percentiles[t][:2]
