"""How many weeks a project's open tickets will take at the pace of its past weeks.

Weeks are drawn at random from the project's history until their throughputs add
up to the number of open tickets. The number of weeks drawn is random, and its
quantiles are the forecast. The chance that k weeks suffice comes from the
distribution of the sum of k draws: the distribution of one draw convolved k times
with itself, which is a power of its Fourier transform. No draws are simulated.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.stats import MEDIAN, P85

# A sum is placed on at most so many points. Only sums that spread over more tickets
# than that are rounded up to multiples of some number of tickets.
POINTS = 2**20
# A sum's distribution is kept within so many standard deviations to both sides of its
# mean. By Chebyshev's inequality less than 1/256 lies outside.
DEVIATIONS = 16


def chance_to_finish(throughputs: np.ndarray, tickets: int, weeks: int) -> float:
    """The chance that ``weeks`` draws from ``throughputs`` add up to ``tickets`` or more."""
    above = throughputs - throughputs.min()
    missing = tickets - weeks * int(throughputs.min())
    if missing <= 0:
        return 1.0
    most = int(above.max())
    width = 2 * DEVIATIONS * ceil(above.std() * sqrt(weeks)) + most
    unit = -(-min(weeks * most, width) // POINTS) or 1
    steps = -(-above // unit)
    largest = weeks * int(steps.max())
    size = 1 << min(largest, width // unit).bit_length()
    # The transform of a distribution on a circle: sums that differ by ``size`` fall together,
    # and only one of them is near the mean.
    one = np.fft.rfft(np.bincount(steps % size, minlength=size) / len(steps))
    shares = np.fft.irfft(one**weeks, size)
    lowest = min(max(round(weeks * steps.mean()) - size // 2, 0), max(largest + 1 - size, 0))
    sums = lowest + (np.arange(size) - lowest) % size
    # What rounding up has added to a sum, but for rare ones; nothing for a few weeks.
    added = weeks * float((steps * unit - above).mean()) - 2 * unit * sqrt(weeks)
    return float(shares[sums * unit >= missing + max(added, 0)].sum())


def weeks_needed(throughputs: np.ndarray, tickets: int, quantile: float) -> int:
    """The smallest number of weeks that suffice for ``tickets`` with a chance of ``quantile``."""

    def suffice(weeks: int) -> bool:
        return chance_to_finish(throughputs, tickets, weeks) >= quantile - 1e-9

    never = -(-tickets // int(throughputs.max())) - 1
    step = 1
    many = max(round(tickets / throughputs.mean()), never + 1)
    while not suffice(many):
        never, many, step = many, many + step, 2 * step
    few = max(many - step, never)
    while few > never and suffice(few):
        step *= 2
        few, many = max(few - step, never), few
    while many - few > 1:
        middle = (few + many) // 2
        few, many = (few, middle) if suffice(middle) else (middle, many)
    return many


def delivery_forecast(open_tickets: DataFrame, weekly: DataFrame) -> DataFrame:
    """Per project, the weeks that suffice for its open tickets with even and with 85% chance.

    Args:
        open_tickets: one row for each open ticket, with ``project_key``.
        weekly: past ``throughput`` for each ``project_key`` and week; null counts as 0.

    Returns ``project_key, open_tickets, weeks_p50, weeks_p85`` for projects that
    have open tickets and a week in which tickets were finished. A project's history
    grows with the calendar, not with its tickets.
    """
    past = weekly.groupBy("project_key").agg(F.collect_list(F.coalesce("throughput", F.lit(0))).alias("past"))
    left = open_tickets.groupBy("project_key").agg(F.count("*").alias("open_tickets"))
    both = left.join(past.where(F.array_max("past") > 0), "project_key")

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cases = zip(batch["past"].to_pylist(), batch["open_tickets"].to_pylist(), strict=True)
            weeks = [[weeks_needed(np.array(past), tickets, q) for q in (MEDIAN, P85)] for past, tickets in cases]
            columns = [pa.array([w[i] for w in weeks], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["project_key"], batch["open_tickets"], *columns], names)

    names = ["project_key", "open_tickets", "weeks_p50", "weeks_p85"]
    return both.mapInArrow(forecast, "project_key string, open_tickets long, weeks_p50 long, weeks_p85 long")
