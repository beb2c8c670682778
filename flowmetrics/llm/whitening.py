"""Whitening of vectors with an exact covariance matrix.

Components are scaled to whole numbers, so that sums over any number of vectors
are exact and don't depend on their order. The sums of products of all pairs of
dimensions, the scatter, come from bit slices: the rows' bits of one place in one
dimension are packed into words, a plane. The rows that have both bits of two
planes are counted by a bitwise AND, and each count weighs as much as its two
places. The covariance is centred in whole numbers before it becomes floating
point, so large means cost no precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.llm.vectors import matrix

WIDEST = 48  # bits in which the entries of a dimension may differ within a batch


def whole_numbers(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """``key`` and ``x``, each entry times ``scale`` rounded down plus ``shift``, as array<long>.

    Vectors that are null or hold null or non-finite entries are left out.
    Vectors shorter than the longest are filled up as if with zeros.
    """
    rows = vectors.select(vectors[key].alias(key), vectors[vector].cast("array<double>").alias("x"))
    rows = rows.where(F.col("x").isNotNull() & F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    longest = rows.agg(F.coalesce(F.max(F.size("x")), F.lit(0))).first()[0]
    missing = F.array_repeat(F.lit(shift).cast("long"), F.lit(longest) - F.size("x"))
    return rows.withColumn("x", F.concat(F.transform("x", lambda c: F.floor(c * scale) + shift), missing))


def _planes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bits of the whole numbers ``x``, none negative, as words over 64 rows each; and each plane's dimension and place."""
    x = np.pad(x, ((0, -len(x) % 64), (0, 0)))
    bits = [int(largest).bit_length() for largest in x.max(axis=0)]
    dimension = np.repeat(np.arange(len(bits)), bits)
    place = np.concatenate([np.arange(b) for b in bits]).astype(np.int64)
    planes = np.empty((len(place), len(x) // 64), np.uint64)
    for i, (d, b) in enumerate(zip(dimension, place, strict=True)):
        planes[i] = np.packbits((x[:, d] >> b & 1).astype(np.uint8)).view(np.uint64)
    return planes, dimension, place


def scatter(x: np.ndarray) -> np.ndarray:
    """The exact sums of products of all pairs of columns of whole numbers, as Python integers."""
    rows, dimensions = x.shape
    low = x.min(axis=0)
    x = x - low
    if x.max(initial=0) >> WIDEST:
        raise ValueError(f"entries of a dimension differ by 2**{WIDEST} or more")
    planes, dimension, place = _planes(x)
    half = np.zeros((dimensions, dimensions), object)
    for i in range(len(planes)):
        # Pairs with the planes from this one on; those within one dimension count twice but for the plane itself.
        both = np.bitwise_count(planes[i] & planes[i:]).sum(axis=1, dtype=np.int64) << place[i:]
        both[1:][dimension[i + 1 :] == dimension[i]] *= 2
        begins = np.flatnonzero(np.diff(dimension[i:], prepend=-1))
        half[dimension[i], dimension[i:][begins]] += np.add.reduceat(both, begins).astype(object) * (1 << int(place[i]))
    products = half + np.triu(half, 1).T
    low, sums = low.astype(object), x.sum(axis=0).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _scatters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The scatter of all rows of a task, with a further dimension of ones that yields counts and sums."""
    total = None
    for batch in batches:
        if batch.num_rows:
            x = matrix(batch.column("x")).astype(np.int64)
            part = scatter(np.hstack([x, np.ones((len(x), 1), np.int64)]))
            total = part if total is None else total + part
    if total is not None:
        i, j = np.triu_indices(len(total))
        columns = [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(list(total[i, j]), pa.decimal128(38))]
        yield pa.RecordBatch.from_arrays(columns, ["i", "j", "total"])


@dataclass
class Whitener:
    """The mean of ``n`` vectors, ``sums / n``, and for each component its direction, divided by its deviation, and its share of the variance."""

    n: int
    sums: list[int]
    directions: np.ndarray  # dimensions x components
    explained: list[float]


def fit(rows: DataFrame, top: int = 8) -> Whitener:
    """The ``top`` principal components of the column ``x`` of ``rows``, by falling variance.

    The driver gets one number for each pair of dimensions. Components without
    variance are left out, so equal vectors, one vector or none have none.
    """
    parts = rows.select("x").mapInArrow(_scatters, "i int, j int, total decimal(38,0)")
    totals = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not totals:
        return Whitener(0, [], np.zeros((0, 0)), [])
    size = max(r.i for r in totals) + 1
    products = np.zeros((size, size), object)
    for r in totals:
        products[r.i, r.j] = products[r.j, r.i] = int(r.total)
    n, sums = products[-1, -1], products[-1, :-1]
    covariance = ((n * products[:-1, :-1] - np.outer(sums, sums)) / n**2).astype(float)
    variances, vectors = np.linalg.eigh(covariance)
    real = variances > variances.max(initial=0) * len(variances) * np.finfo(float).eps
    best = [i for i in reversed(range(len(variances))) if real[i]][:top]
    return Whitener(n, list(sums), vectors[:, best] / np.sqrt(variances[best]), list(variances[best] / np.trace(covariance)))


def whiten(rows: DataFrame, whitener: Whitener) -> DataFrame:
    """``rows`` with ``whitened``, one number for each component, and ``deviation`` in place of ``x``.

    Over the rows that the whitener was fitted to, the components have mean 0,
    variance 1 and no correlation. ``deviation`` is the squared distance from the
    mean times ``n ** 2``, exactly, or null where that exceeds a long.
    """
    n, directions = whitener.n, whitener.directions
    quotient = np.array([s // n for s in whitener.sums], np.int64)
    remainder = np.array([s % n for s in whitener.sums], np.int64)
    kept = [c for c in rows.columns if c != "x"]
    schema = T.StructType([*rows.select(kept).schema, T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = matrix(batch.column("x")).astype(np.int64).reshape(len(batch), -1)[:, : len(quotient)] - quotient
            centred = apart - remainder / n if n else apart
            too_large = (centred**2).sum(axis=1) * float(n) ** 2 >= 2.0**63 * (1 - 1e-9)
            # Whole numbers wrap around, which is harmless where the sum fits.
            deviation = ((apart * n - remainder) ** 2).sum(axis=1)
            whitened = centred @ directions
            ends = np.arange(len(batch) + 1, dtype=np.int32) * whitened.shape[1]
            columns = [pa.array(deviation, pa.int64(), mask=too_large), pa.ListArray.from_arrays(ends, whitened.ravel())]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *columns], schema.names)

    return rows.select(*kept, "x").mapInArrow(project, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the column ``whitened`` is from the identity matrix, by its worst entry."""
    entry = [F.col("whitened")[i] for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    errors = [F.abs(F.covar_pop(entry[i], entry[j]) - float(i == j)) for i, j in pairs]
    return whitened.agg(F.array_max(F.array(F.lit(0.0), *errors))).first()[0]
