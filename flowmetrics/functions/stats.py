"""Percentile expressions shared by the per-ticket and weekly reports.

Cycle-time percentiles are exact and linear: the q-th percentile of n sorted
values is the value at position q*(n-1), interpolated between neighbours.
The result is rounded to six decimals before it is rounded up to whole days,
so that floating-point noise such as 20.000000000000004 cannot add a day.

Spark's exact ``percentile`` keeps one count per distinct value in its
aggregation buffer and merges partial buffers across the shuffle; cycle times
are whole days, so the buffer stays small however many tickets a group holds.
The approximate variant uses ``percentile_approx`` with a rank error of
``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEDIAN = 0.5
P85 = 0.85

# Rank error 1/APPROX_ACCURACY; well inside a 1% rank tolerance.
APPROX_ACCURACY = 10_000


def round_up(x: Column) -> Column:
    """Round a float percentile up to a whole number, ignoring float noise."""
    return F.ceil(F.round(x, 6)).cast("bigint")


def exact_percentiles(col: str, qs=(MEDIAN, P85)) -> Column:
    """Array of exact linear percentiles of ``col`` (aggregate or window)."""
    return F.percentile(F.col(col), [float(q) for q in qs])


def approx_percentiles(col: str, qs=(MEDIAN, P85), accuracy: int = APPROX_ACCURACY) -> Column:
    """Array of approximate percentiles of ``col``; each is a value of the group."""
    return F.percentile_approx(F.col(col), [float(q) for q in qs], accuracy)
