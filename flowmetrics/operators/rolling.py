"""Trailing-window metrics per finished ticket.

For every finished ticket T the frame is each finished ticket U of the same
series (by default the same project) with ``T.end - lookback <= U.end <=
T.end``, closed at both ends, so tickets finishing at the same instant see each
other. Over the frame we report the median and 85th percentile cycle time
(exact, linear, rounded up) and the throughput (frame size).

The frame depends on the instant of the finish alone, so tickets are first
counted by series, finish and cycle time, and metrics are found once for each
instant and joined back to the tickets. A lookback is cut into equal time blocks,
and each block of a series is worked through in the order of time: it begins with
counts for the blocks that its first frame spans, counts are added as tickets
finish and taken off again once a lookback has passed. What is kept at any moment
is one batch of rows and one count for each cycle time, however many tickets a
series, a block or an instant holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.functions.stats import MEDIAN, P85
from flowmetrics.functions.weeks import MICROS_PER_DAY

BLOCKS = 8  # time blocks of a lookback, or fewer where it can't be divided evenly
PERCENTILES = {"median_cycletime": MEDIAN, "p85_cycletime": P85}


def values_at_ranks(
    values: np.ndarray,
    times: np.ndarray,
    begin: np.ndarray,
    end: np.ndarray,
    rank: np.ndarray,
    common: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """The value at place ``rank`` (from 0) in the order of each frame.

    Frame ``i`` holds ``values[begin[i]:end[i]]``, each as often as ``times`` says,
    which may be negative and take off what came before. Frames that begin at 0
    also hold each of the ascending values ``common`` as often as ``counts`` says.
    Values are whole numbers and are found bit by bit: running counts tell how many
    of a frame have a 0 there.
    """
    every = np.concatenate([values, common])
    lowest = every.min()
    rest, common = values - lowest, common - lowest
    below = np.concatenate([[0], np.cumsum(counts)])
    has_common = begin == 0
    found = np.zeros_like(rank)
    for bit in reversed(range(int(every.max() - lowest).bit_length())):
        is_zero = (rest >> bit & 1) == 0
        zeros = np.concatenate([[0], np.cumsum(is_zero)])
        weight = np.concatenate([[0], np.cumsum(times * is_zero)])
        in_common = below[np.searchsorted(common, found + (1 << bit))] - below[np.searchsorted(common, found)]
        smaller = weight[end] - weight[begin] + has_common * in_common
        one = rank >= smaller
        found = found + (one.astype(np.int64) << bit)
        rank = rank - np.where(one, smaller, 0)
        begin = np.where(one, zeros[-1] + begin - zeros[begin], zeros[begin])
        end = np.where(one, zeros[-1] + end - zeros[end], zeros[end])
        order = np.argsort(~is_zero, kind="stable")
        rest, times = rest[order], times[order]
    return found + lowest


def _changes(table: pa.Table, columns: list[str]) -> np.ndarray:
    """Which rows differ from the row before in one of ``columns``; nulls are equal, and the first row does not differ."""
    differs = np.zeros(len(table), bool)
    for name in columns:
        column = table[name]
        now, before = column.slice(1), column.slice(0, max(len(column) - 1, 0))
        one_null = pc.xor(pc.is_null(now), pc.is_null(before))
        differs[1:] |= pc.or_(one_null, pc.fill_null(pc.not_equal(now, before), False)).to_numpy().astype(bool)
    return differs


class _Counts:
    """How often each cycle time is in the frame at some moment, and how many tickets are."""

    def __init__(self) -> None:
        self.days = self.times = np.zeros(0, np.int64)
        self.tickets = 0

    def add(self, days: np.ndarray, times: np.ndarray, tickets: int) -> None:
        self.days, place = np.unique(np.concatenate([self.days, days]), return_inverse=True)
        self.times = np.bincount(place, np.concatenate([self.times, times]), len(self.days)).astype(np.int64)
        self.days, self.times = self.days[self.times > 0], self.times[self.times > 0]
        self.tickets += tickets


def _percentiles(
    days: np.ndarray, times: np.ndarray, begin: np.ndarray, end: np.ndarray, before: _Counts, quantiles: list[float], approx: bool
) -> list[pa.Array]:
    """One array for each quantile, null for frames without a known cycle time; arguments as in ``values_at_ranks``."""
    running = np.concatenate([[0], np.cumsum(times)])
    size = running[end] - running[begin] + before.times.sum() * (begin == 0)
    some = size > 0
    result = np.zeros((len(quantiles), len(size)), np.int64)
    if some.any():
        place = np.multiply.outer(quantiles, size[some] - 1)
        ranks = np.ceil(place).astype(np.int64)[None]
        if not approx:
            ranks = np.concatenate([ranks, np.floor(place).astype(np.int64)[None]])
        spans = [np.broadcast_to(x[some], ranks.shape) for x in (begin, end)]
        found = values_at_ranks(days, times, *spans, ranks, before.days, before.times)
        between = found[-1] + (found[0] - found[-1]) * (place - np.floor(place))
        result[:, some] = np.ceil(np.round(between, 6))
    return [pa.array(r, pa.int64(), mask=~some) for r in result]


def _frame_metrics(keys: list[str], quantiles: list[float], approx: bool, names: list[str]):
    """Metrics at each instant at which tickets finish, from the rows of ``_steps`` in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        before = _Counts()
        for batch in chain(batches, [None]):  # None: no more rows
            waiting += [batch] if batch is not None and batch.num_rows else []
            if not waiting:
                continue
            table = pa.Table.from_batches(waiting).combine_chunks()
            new_block = _changes(table, keys)
            begins = np.flatnonzero(new_block | _changes(table, ["at", "leaving"]))
            # The last instant may go on in the next batch.
            cut = len(table) if batch is None else int(begins[-1]) if len(begins) else 0
            waiting = table.slice(cut).to_batches()
            if not cut:
                continue

            rows = table.slice(0, cut)
            starts = np.maximum.accumulate(np.where(new_block[:cut], np.arange(cut), 0))
            finishing = pc.and_(pc.is_valid(rows["at"]), pc.invert(rows["leaving"])).to_numpy()
            ends = np.append(begins[begins < cut], cut) - 1
            asked = ends[finishing[ends]]
            times = rows["times"].to_numpy()
            known = pc.is_valid(rows["days"]).to_numpy()
            days = pc.fill_null(rows["days"], 0).to_numpy()
            begin, end = starts[asked], asked + 1
            running = np.concatenate([[0], np.cumsum(times)])
            throughput = running[end] - running[begin] + before.tickets * (begin == 0)
            columns = [rows[c].take(pa.array(asked)) for c in (*keys[:-1], "at")]
            found = _percentiles(days, times * known, begin, end, before, quantiles, approx) if quantiles else []
            yield from pa.Table.from_arrays([*columns, *found, pa.array(throughput, pa.int64())], names).to_batches()

            last = starts[-1]
            if last or (cut < len(table) and new_block[cut]):
                before = _Counts()
            if not (cut < len(table) and new_block[cut]):
                rest = np.flatnonzero(known[last:]) + last
                before.add(days[rest], times[rest], int(times[last:].sum()))

    return run


def _steps(finished: DataFrame, by: tuple[str, ...], days: Column, lookback_us: int) -> DataFrame:
    """How the counts of each block's frames change: what they begin with (``at`` is null), what comes and what is ``leaving``."""
    blocks = math.gcd(lookback_us, BLOCKS)
    at = F.unix_micros("timestamp_end")
    counted = finished.groupBy(*by, at.alias("at"), days.alias("days")).agg(F.count("*").alias("times"))
    counted = counted.withColumn("block", F.floor(F.col("at") / (lookback_us // blocks)))
    twice = counted.withColumn("leaving", F.explode(F.array(F.lit(False), F.lit(True))))
    moves = twice.select(
        *by,
        (F.col("block") + F.when(F.col("leaving"), blocks).otherwise(0)).alias("block"),
        (F.col("at") + F.when(F.col("leaving"), lookback_us).otherwise(0)).alias("at"),
        "leaving",
        "days",
        F.when(F.col("leaving"), -F.col("times")).otherwise(F.col("times")).alias("times"),
    )
    later = F.explode(F.sequence(F.col("block") + 1, F.col("block") + blocks)).alias("block")
    whole = counted.groupBy(*by, "block", "days").agg(F.sum("times").alias("times"))
    first = whole.select(*by, later, "days", "times").groupBy(*by, "block", "days").agg(F.sum("times").alias("times"))
    return moves.unionByName(first.withColumn("leaving", F.lit(False)), allowMissingColumns=True)


def _with_frames(
    cycle_times: DataFrame, by: tuple[str, ...], lookback_days: float, quantiles: dict[str, float], approx: bool = False
) -> DataFrame:
    """Finished tickets with ``quantiles`` of the cycle times in their frames, and ``throughput``."""
    lookback_us = int(round(lookback_days * MICROS_PER_DAY))
    finished = cycle_times.where(F.col("timestamp_end").isNotNull())
    # Series columns get names that no column of the tickets has.
    series = {c: f"__series_{i}" for i, c in enumerate(by)}
    renamed = finished.select("timestamp_end", "cycletime", *[F.col(c).alias(s) for c, s in series.items()])
    days = F.col("cycletime").cast("long") if quantiles else F.lit(None).cast("long")
    steps = _steps(renamed, tuple(series.values()), days, lookback_us)

    keys = [*series.values(), "block"]
    metrics = [*quantiles, "throughput"]
    fields = [*steps.select(*series.values()).schema, T.StructField("__at", T.LongType()), *(T.StructField(m, T.LongType()) for m in metrics)]
    schema = T.StructType(fields)
    run = _frame_metrics(keys, list(quantiles.values()), approx, schema.names)
    frames = steps.repartition(*keys).sortWithinPartitions(*keys, "at", "leaving").mapInArrow(run, schema)

    same = reduce(lambda a, b: a & b, [finished[c].eqNullSafe(frames[s]) for c, s in series.items()], F.unix_micros(finished["timestamp_end"]) == frames["__at"])
    return finished.join(frames, same).select(*[finished[c] for c in finished.columns], *metrics)


def rolling_metrics(
    cycle_times: DataFrame,
    by: tuple[str, ...] | list[str] = ("project_key",),
    lookback_days: float = 7,
    approx: bool = False,
) -> DataFrame:
    """Trailing-frame median, p85 and throughput per finished ticket.

    ``cycle_times`` has ``ticket_id, timestamp_start, timestamp_end,
    cycletime`` and the ``by`` columns; open tickets (null end) are skipped.
    ``by=()`` treats all tickets as one flow. Returns the input columns plus
    ``median_cycletime, p85_cycletime, throughput`` (all bigint). Tickets with a
    null cycle time count towards throughput only.

    With ``approx`` a percentile is the next value of the frame instead of a
    point between two, which halves the search.
    """
    return _with_frames(cycle_times, tuple(by), lookback_days, PERCENTILES, approx)


def rolling_throughput(
    cycle_times: DataFrame,
    by: tuple[str, ...] | list[str] = ("project_key",),
    lookback_days: float = 7,
) -> DataFrame:
    """Tickets of the same series finished in the trailing frame of each ticket."""
    return _with_frames(cycle_times, tuple(by), lookback_days, {}).select(*by, "ticket_id", "timestamp_end", "throughput")
