"""Delivery forecasts against exact sums and against the chances they promise."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowmetrics.operators.forecast import chance_to_finish, delivery_forecast, weeks_needed


def _exact_chances(throughputs, tickets, weeks):
    """Chances for 1 to ``weeks`` weeks by convolving one week at a time; sums from ``tickets`` on count as one."""
    one = np.bincount(np.minimum(throughputs, tickets), minlength=tickets + 1) / len(throughputs)
    total, chances = np.eye(1, tickets + 1)[0], []
    for _ in range(weeks):
        total = np.convolve(total, one)
        total = np.append(total[:tickets], total[tickets:].sum())
        chances.append(total[tickets])
    return chances


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=12).filter(any), st.integers(1, 120))
def test_chances_are_exact(past, tickets):
    past = np.array(past)
    exact = _exact_chances(past, tickets, 25)
    assert np.allclose([chance_to_finish(past, tickets, k) for k in range(1, 26)], exact)
    for q in (0.5, 0.85):
        if exact[-1] > q + 1e-6:
            assert weeks_needed(past, tickets, q) == next(k for k, c in enumerate(exact, 1) if c >= q - 1e-9)


@pytest.mark.parametrize(
    ("past", "tickets"),
    [([10**8, 0], 2 * 10**8), ([10**8, 10**8 + 1, 0], 2 * 10**8), ([i * i * 10**6 for i in range(60)], 10**11), ([0] * 9 + [10**9], 10**11)],
)
def test_large_backlogs_keep_their_chances(past, tickets):
    drawn = np.random.default_rng(0).choice(past, (20_000, 2000)).cumsum(axis=1)
    needed = (drawn < tickets).sum(axis=1) + 1
    for q in (0.5, 0.85):
        weeks = weeks_needed(np.array(past), tickets, q)
        assert (needed <= weeks).mean() >= q - 0.02 and (needed <= weeks - 1).mean() <= q + 0.02


def test_forecast_by_project(spark):
    opened = spark.createDataFrame([("A", 1)] * 7 + [("no history", 1), ("only empty weeks", 1)], "project_key string, ticket_id int")
    weekly = spark.createDataFrame([("A", 2), ("A", None), ("A", 2), ("none open", 3), ("only empty weeks", None)], "project_key string, throughput long")
    (row,) = delivery_forecast(opened, weekly).collect()
    # Four weeks of 2 are needed, and two of three weeks are such.
    assert tuple(row) == ("A", 7, 6, 8)
    assert delivery_forecast(opened.limit(0), weekly).count() == 0
