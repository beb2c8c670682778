"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from flowmetrics.llm import near_vectors, neighbours

SCHEMA = "vec_id long, embedding array<float>, keys string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(0)
    some = rng.normal(size=(1500, 24)).astype(np.float32)
    some[1000:1200] = some[5] + 0.02 * rng.normal(size=(200, 24))  # near copies
    some[1200:1210] = some[7]  # exact copies
    odd = [(9000, None), (9001, []), (9002, [0.0] * 24), (9003, [1.0] * 23 + [None]), (9004, [float("nan")] * 24), (9005, [float("inf")] * 24), (9006, [0.001, 0.0])]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(some)] + [(i, v, "x") for i, v in odd], SCHEMA)
    return some.astype(float), table.repartition(4)


def test_nearest_finds_nine_of_ten(vectors):
    some, table = vectors
    got = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), top=10).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 20))
    recall = []
    for q, rows in got.items():
        scores = some @ some[q]
        scores[q] = -np.inf
        rows.sort()
        assert rows == sorted(rows, key=lambda r: (-r[2], r[1])) and all(abs(scores[v] - s) < 1e-9 for _, v, s in rows if v < 9000)
        recall.append(np.mean([s >= np.sort(scores)[-10] - 1e-9 for _, _, s in rows]))
    assert np.mean(recall) >= 0.9
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_near_duplicates_equal_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 50)  # large lists are then compared in blocks
    some, table = vectors
    unit = some / np.linalg.norm(some, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    low = np.arange(len(some))
    for _ in range(20):
        low = np.minimum(low, np.where(linked, low[None, :], len(some)).min(axis=1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicates(table).collect()}
    assert {i: got[i] for i in range(len(some))} == {i: (int(n), int(c), bool(c == i)) for i, (n, c) in enumerate(zip(linked.sum(axis=1), low, strict=True))}
    assert all(got[i] == (0, i, True) for i in range(9000, 9007))
    assert near_vectors.near_duplicates(table.limit(0)).count() == 0
