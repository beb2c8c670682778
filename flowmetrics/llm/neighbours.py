"""Approximate nearest neighbours by inner product along shifted Hilbert curves.

Vectors are projected to a few dimensions in several ways, each time shifted
anew, and ordered along a Hilbert curve. Every order is cut into windows of
neighbouring keys. As the vectors of a window are alike, their mean tells how
well they fit a query. A query meets the vectors of its own windows and of those
with the best means, by their original values, and its best results merge.

Windows hold about the square root of the table's rows, and the vectors that a
query meets grow more slowly than the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.llm.groups import map_units
from flowmetrics.llm.storage import saved
from flowmetrics.llm.vectors import longest, matrix, usable

DIMENSIONS = 8
BITS = 5  # of a key for each dimension
WINDOWS = 4096  # of a curve at most, so that the means of all fit into every task
BLOCK_ROWS = 8192  # vectors, and queries, of a window that one task compares at once


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid coordinates below ``2**bits``."""
    axes = cells.astype(np.int64).T.copy()
    # From the coarsest bit on, undo the turns and mirrors of the sub-cubes.
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            mirrored = (axis >> bit & 1).astype(bool)
            swap = np.where(mirrored, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(mirrored, low, swap)
            axis ^= swap
    # What is left is a Gray code over all axes.
    key = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> bit & 1
            key = key << 1 | parity
    return key


def _curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of one curve. Curves share a rotation as long as it has dimensions that none of them used."""
    size = vectors.shape[1]
    turn, part = divmod(curve, max(1, size // DIMENSIONS))
    rotation = np.linalg.qr(np.random.default_rng(turn).normal(size=(size, size)))[0]
    shown = rotation[:, part * DIMENSIONS : (part + 1) * DIMENSIONS]
    spread = vectors @ shown / np.linalg.norm(vectors, axis=1, keepdims=True) * np.sqrt(size)
    shift = np.random.default_rng(curve).random(shown.shape[1]) / 2
    cells = np.floor((np.tanh(spread * 0.8) / 2 + 0.5 + shift) / 1.5 * (1 << BITS))
    return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS)


class _Curves:
    """Every curve's cuts, and the windows between them, numbered over all curves."""

    def __init__(self, cuts: list[list[int]]):
        self.cuts = [np.array(c, np.int64) for c in cuts]
        self.each = len(cuts[0]) + 1

    def windows(self, vectors: np.ndarray, mix: np.ndarray) -> np.ndarray:
        """The window of each vector on each curve. Equal keys that fill several windows are spread over them by ``mix``."""
        found = []
        for curve, cuts in enumerate(self.cuts):
            keys = _curve_keys(vectors, curve)
            first, last = np.searchsorted(cuts, keys, "left"), np.searchsorted(cuts, keys, "right")
            found.append(curve * self.each + first + mix % (last - first + 1))
        return np.stack(found, axis=1)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each window, with the sum of what the rows of a task hold for it."""
    windows, sums = np.array([], np.int64), None
    for batch in batches:
        if batch.num_rows:
            own = matrix(batch.column("sums"))
            both = np.concatenate([windows, batch.column("window").to_numpy()])
            windows, place = np.unique(both, return_inverse=True)
            joined = np.zeros((len(windows), own.shape[1]))
            np.add.at(joined, place, own if sums is None else np.concatenate([sums, own]))
            sums = joined
    if sums is not None:
        yield pa.RecordBatch.from_arrays([pa.array(windows), pa.array(list(sums))], ["window", "sums"])


def _means(placed: DataFrame, count: int) -> np.ndarray:
    """The mean vector of each of ``count`` windows; those without vectors have a null mean."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    own = np.pad(matrix(batch.column("vector")), ((0, 0), (0, 1)), constant_values=1)
                    for windows in matrix(batch.column("windows")).T:
                        yield pa.RecordBatch.from_arrays([pa.array(windows), pa.array(list(own))], ["window", "sums"])

        return _summed(parts())

    schema = "window long, sums array<double>"
    found = placed.select("vector", "windows").mapInArrow(partial, schema).repartition("window").mapInArrow(_summed, schema).toArrow()
    sums = matrix(found.column("sums"))
    means = np.full((count, sums.shape[1] - 1), np.nan)
    means[found.column("window").to_numpy()] = sums[:, :-1] / sums[:, -1:]
    return means


def _best(top: int):
    """Compares the queries of each unit with its vectors; the ``top`` best of each, and all that are as good."""

    def run(table: pa.Table) -> pa.Table:
        units, asks, keys = (table.column(c).to_numpy() for c in ("unit", "asks", "key"))
        values = matrix(table.column("vector"))
        bounds = np.flatnonzero(np.r_[True, units[1:] != units[:-1], True])
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            here = np.arange(begin, end)
            seekers, points = here[asks[begin:end]], here[~asks[begin:end]]
            for some in np.array_split(seekers, len(seekers) // 256 + 1) if len(points) else []:
                score = values[some] @ values[points].T
                score[keys[some][:, None] == keys[points]] = -np.inf
                least = np.partition(score, -top, axis=1)[:, -top] if len(points) > top else np.full(len(some), -np.inf)
                i, j = np.nonzero((score >= (least - 1e-9 * np.abs(least))[:, None] if len(points) > top else True) & (score > -np.inf))
                found.append((some[i], points[j]))
        i, j = np.concatenate(found or [np.zeros((2, 0), np.int64)], axis=1)
        # Summed anew, a pair has the same score in whatever window it meets.
        scores = [(values[a] * values[b]).sum(axis=1) for a, b in zip(*(np.array_split(x, len(i) // 100_000 + 1) for x in (i, j)), strict=True)]
        kind = table.schema.field("key").type
        return pa.table({"query_id": pa.array(keys[i], kind), "key": pa.array(keys[j], kind), "score": np.concatenate(scores)})

    return run


def nearest(
    vectors: DataFrame, queries: DataFrame, top: int = 20, curves: int = 8, effort: float = 7.0, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``top`` vectors with the largest inner product for each query.

    Args:
        vectors, queries: tables with a unique ``key`` and ``vector``; shorter
            vectors count as filled up with zeros. A query is no neighbour of a
            vector with its own key.
        curves: orders to search; more of them find more true neighbours.
        effort: a query is compared with about ``effort * n ** 0.75`` of ``n``
            vectors, some of them more than once.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, nearest first
    and ties by smaller key; fewer rows if fewer vectors were met. Vectors that
    are null, zero, or hold null or non-finite components take no part. Repeated
    rows count once.
    """
    size = longest(vectors, queries, vector=vector)
    # Of equal vectors only the first can be among the best of a query.
    first = F.dense_rank().over(Window.partitionBy("vector").orderBy("key")) <= top + 1
    points = saved(usable(vectors, key, vector, size).withColumn("first", first).where("first").select("key", "vector", F.xxhash64("key").alias("mix")), "vectors")
    kind = points.schema["key"].dataType.simpleString()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = matrix(batch.column("vector"))
                yield pa.RecordBatch.from_arrays([pa.array(_curve_keys(own, c)) for c in range(curves)], [f"c{c}" for c in range(curves)])

    total = points.count()
    each = min(math.isqrt(total), WINDOWS) or 1
    shares = [i / each for i in range(1, each)] or [0.5]
    places = points.select("vector").mapInArrow(keyed, ", ".join(f"c{c} long" for c in range(curves)))
    cuts = places.agg(*[F.percentile_approx(f"c{c}", shares, 20 * each) for c in range(curves)]).first()
    if not total:
        return points.select(F.col("key").alias("query_id"), F.lit(1).alias("rank"), F.col("key").alias(key), F.lit(0.0).alias("score"))
    order = _Curves(list(cuts))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                windows = order.windows(matrix(batch.column("vector")), batch.column("mix").to_numpy())
                yield batch.append_column("windows", pa.array(list(windows)))

    described = f"key {kind}, vector {points.schema['vector'].dataType.simpleString()}, mix long, windows array<long>"
    placed = saved(points.mapInArrow(place, described), "curve-windows")
    means = _means(placed, curves * order.each)
    chosen = min(math.ceil(effort * total**0.75 / (total / order.each)), len(means))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                own = matrix(part.column("vector"))
                fit = np.nan_to_num(own @ means.T, nan=-np.inf)
                np.put_along_axis(fit, order.windows(own, part.column("mix").to_numpy()), np.inf, axis=1)
                windows = np.argpartition(-fit, chosen - 1, axis=1)[:, :chosen]
                yield part.append_column("windows", pa.array(list(windows)))

    asking = usable(queries, key, vector, size).withColumn("mix", F.xxhash64("key"))
    asking = saved(asking.mapInArrow(choose, described), "chosen-windows")

    # Windows with very many queries or vectors are compared part by part; the list has a row for each window.
    def parts(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.explode("windows").alias("window")).groupBy("window").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    split = F.broadcast(saved(parts(placed, "point_parts").join(parts(asking, "query_parts"), "window"), "window-parts"))

    def dealt(table: DataFrame, asks: bool) -> DataFrame:
        own, other = ("query_parts", "point_parts") if asks else ("point_parts", "query_parts")
        rows = table.select("key", "vector", "mix", F.explode("windows").alias("window")).join(split, "window")
        rows = rows.withColumn("own", F.pmod("mix", own)).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        pair = ("own", "other") if asks else ("other", "own")
        return rows.select(F.xxhash64("window", *[F.col(c).cast("long") for c in pair]).alias("unit"), F.lit(asks).alias("asks"), "key", "vector")

    met = map_units(dealt(placed, False).union(dealt(asking, True)), _best(top), f"query_id {kind}, key {kind}, score double")
    # A pair that met on several curves has one rank.
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "key"))
    return met.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", F.col("key").alias(key), "score").distinct()
