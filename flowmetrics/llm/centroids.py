"""Clusters of vectors around centroids, with distances ruled out by Ptolemy's inequality.

The first centroids are some of the vectors, and these stay on as pivots: each
vector's distances to them are computed once and stored. For points x and c and
pivots p and q, Ptolemy's inequality says

    |x c| * |p q| >= | |x p| * |c q| - |x q| * |c p| |

so stored distances bound the distance to any later centroid from below. Centroids
whose bound exceeds the distance to one already compared are passed over; the
others are compared exactly. Vectors are whole numbers, bounds are rounded down by
more than floating-point arithmetic can err, and ties go to the smaller number, so
the clusters are those that comparing everything would give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.llm.storage import saved
from flowmetrics.llm.vectors import matrix

LARGEST = 2**27  # entries from this on could make a squared distance exceed a long
ERROR = 1e-13  # far above the relative error of the few operations in a bound


def _squared(x: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((x - point) ** 2).sum(axis=1)


def lower_bounds(stored: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers that the squared distances of vectors to ``centroids`` don't fall below.

    Args:
        stored: squared distances of each vector to each of ``pivots``. Each pivot
            is paired with the next.
    """
    to_pivot = np.sqrt(stored)
    of_centroid = np.sqrt([_squared(pivots, c) for c in centroids])
    bounds = np.zeros((len(stored), len(centroids)))
    for p in range(len(pivots)):
        q = (p + 1) % len(pivots)
        apart = np.sqrt(((pivots[p] - pivots[q]) ** 2).sum())
        if apart:
            one, other = np.outer(to_pivot[:, p], of_centroid[:, q]), np.outer(to_pivot[:, q], of_centroid[:, p])
            np.maximum(bounds, (np.abs(one - other) - ERROR * (one + other)) / apart, out=bounds)
    return bounds**2 * (1 - ERROR)


def nearest(x: np.ndarray, stored: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector the number of its nearest centroid, the squared distance, and how many centroids it was compared with."""
    bounds = lower_bounds(stored, pivots, centroids)
    first = bounds.argmin(axis=1)
    cluster = first.copy()
    distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
    compared = np.ones(len(x), np.int64)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= distance) & (first != number))
        found = _squared(x[rows], centroid)
        compared[rows] += 1
        better = (found < distance[rows]) | ((found == distance[rows]) & (number < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = number, found[better]
    return cluster, distance, compared


def _whole_numbers(vectors: DataFrame, key: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    rows = vectors.select(vectors[key].alias(key), vectors[vector].cast("array<double>").alias("x"))
    finite = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.where((F.size("x") == dimensions) & finite).withColumn("x", F.transform("x", lambda c: F.floor(c * scale)))


def _with_distances(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``rows`` with their squared distances to all pivots, ``stored``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x")).astype(np.int64)
            if np.abs(x).max(initial=0) >= LARGEST:
                raise ValueError(f"scaled entries must stay below {LARGEST}")
            stored = np.stack([_squared(x, p) for p in pivots], axis=1)
            ends = np.arange(len(x) + 1, dtype=np.int32) * len(pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, stored.ravel())], [*batch.schema.names, "stored"])

    return rows.mapInArrow(measure, T.StructType([*rows.schema, T.StructField("stored", T.ArrayType(T.LongType()))]))


def _means(rows: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The means, rounded down, of the vectors nearest to each centroid; centroids without vectors stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row for each centroid: the sums of its vectors' entries, and their number.
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            x = matrix(batch.column("x"))
            cluster, _, _ = nearest(x, matrix(batch.column("stored")), pivots, centroids)
            np.add.at(sums, cluster, np.hstack([x, np.ones((len(x), 1), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums))), pa.array(list(sums))], ["cluster", "sums"])

    parts = rows.select("x", "stored").mapInArrow(add_up, "cluster long, sums array<long>")
    added = parts.select("cluster", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(F.sum("part").alias("sum"))
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for r in added.collect():  # one row for each centroid and dimension
        sums[r["cluster"], r["place"]] = r["sum"]
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)


def cluster(
    vectors: DataFrame,
    count: int = 16,
    rounds: int = 3,
    key: str = "vec_id",
    vector: str = "embedding",
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's cluster after ``rounds`` of moving centroids to the mean of their vectors.

    Entries are multiplied by ``scale`` and rounded down to whole numbers. Vectors
    that are null, not of ``dimensions`` entries or hold null or non-finite ones are
    left out. The first centroids are the ``count`` vectors with the smallest SHA-256
    of ``seed:key``, or all, if fewer. The driver gets sums for each centroid only.

    Returns ``key``, ``cluster`` (int, from 0), ``distance`` (long, squared) and
    ``compared`` (int, with how many centroids the vector was compared at the end);
    and the final centroids, one a row.
    """
    rows = _whole_numbers(vectors, key, vector, dimensions, scale)
    first = rows.orderBy(F.sha2(F.concat_ws(":", F.lit(seed), F.col(key)), 256), "x").limit(count).select("x").collect()
    pivots = np.array([r["x"] for r in first], np.int64).reshape(-1, dimensions)
    rows = saved(_with_distances(rows, pivots), "pivot-distances")
    centroids = pivots
    for _ in range(rounds):
        centroids = _means(rows, pivots, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance, compared = nearest(matrix(batch.column("x")), matrix(batch.column("stored")), pivots, centroids)
            columns = [batch.column(key), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(compared, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    new = [T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType()), T.StructField("compared", T.IntegerType())]
    schema = T.StructType([*rows.select(key).schema, *new])
    return rows.select(key, "x", "stored").mapInArrow(assign, schema), centroids
