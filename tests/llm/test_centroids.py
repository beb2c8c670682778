"""Clusters found with pivot bounds against comparing every centroid."""

from __future__ import annotations

import hashlib

import numpy as np

from flowmetrics.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _expected(ids, x, count, rounds):
    order = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    found = x[order[:count]]
    for _ in range(rounds + 1):
        distance = ((x[:, None] - found[None]) ** 2).sum(axis=-1)
        cluster = distance.argmin(axis=1)
        last, found = found, np.array([x[cluster == k].sum(axis=0) // max((cluster == k).sum(), 1) if (cluster == k).any() else found[k] for k in range(len(found))])
    return sorted(zip(ids, cluster.tolist(), distance.min(axis=1).tolist(), strict=True)), last


def test_clusters_equal_full_comparison(spark):
    rng = np.random.default_rng(3)
    some = (rng.normal(size=(12, 8))[rng.integers(0, 12, 600)] * 3 + rng.normal(size=(600, 8)) / 20).astype(np.float32)
    some[100:300] = some[0]  # ties: many equal vectors, so that first centroids can be equal too
    ids = [*range(599), 598]  # a repeated key
    odd = [(900, None), (901, []), (902, [1.0] * 7), (903, [1.0] * 7 + [None]), (904, [float("nan")] * 8), (905, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in zip(ids, some, strict=True)] + [(i, v, "x") for i, v in odd], SCHEMA)
    rows, found = centroids.cluster(table.repartition(4), count=10, dimensions=8)
    got = rows.collect()
    want, last = _expected(ids, np.floor(64 * some.astype(float)).astype(np.int64), 10, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    assert (found == last).all()
    assert np.mean([r.compared for r in got]) < 5  # bounds rule out most of the 10


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [0.0, 1.0], "")], SCHEMA)
    rows, found = centroids.cluster(table, dimensions=2)
    assert len(found) == 2 and sorted((r.vec_id, r.distance) for r in rows.collect()) == [(1, 0), (2, 0)]
    rows, found = centroids.cluster(table.limit(0), dimensions=2)
    assert len(found) == 0 and rows.count() == 0


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(4)
    pivots, middle, x = (rng.integers(-1000, 1000, (n, 3)) for n in (5, 9, 400))
    pivots[1] = pivots[0]
    x[:5] = pivots
    stored = ((x[:, None] - pivots[None]) ** 2).sum(axis=-1)
    exact = ((x[:, None] - middle[None]) ** 2).sum(axis=-1)
    bounds = centroids.lower_bounds(stored, pivots, middle)
    assert (bounds <= exact).all() and (bounds > exact / 2).mean() > 0.3
