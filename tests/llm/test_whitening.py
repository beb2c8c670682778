"""Whitening and its exact scatter against direct computation."""

from __future__ import annotations

import numpy as np
import pytest

from flowmetrics.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string"


def test_scatter_is_exact():
    rng = np.random.default_rng(0)
    x = np.hstack([rng.integers(-5, 2**40, (150, 2)), rng.integers(99_000, 101_000, (150, 3)), np.full((150, 1), -7)])
    want = x.astype(object).T @ x.astype(object)
    assert (whitening.scatter(x) == want).all()
    assert (whitening.scatter(x[:1]) == x[:1].astype(object).T @ x[:1].astype(object)).all()
    with pytest.raises(ValueError, match="differ"):
        whitening.scatter(np.array([[0], [2**50]]))


def test_whitened_vectors_have_no_correlation(spark):
    rng = np.random.default_rng(1)
    some = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) / 4
    some[:, 5] = some[:, 4]  # one direction without variance
    some[100:150] = some[0]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 6), (1003, [float("-inf")] * 6), (1004, [1.0, 2.0]), (1004, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(some)] + [(i, v, "x") for i, v in odd], SCHEMA)
    rows = whitening.whole_numbers(table.repartition(3))
    # Short vectors count as if they had zeros at the end.
    x = np.floor(1024 * np.vstack([some, [[1, 2, 0, 0, 0, 0]] * 2])).astype(np.int64) + 100_000
    assert sorted(r.x for r in rows.collect()) == sorted(x.tolist())

    whitener = whitening.fit(rows, top=8)
    values = np.linalg.eigvalsh(np.cov(x.T.astype(float), bias=True))[::-1]
    assert np.allclose(whitener.explained[:5], values[:5] / values.sum())
    white = whitening.whiten(rows, whitener)
    assert white.columns == ["vec_id", "deviation", "whitened"]
    got = white.collect()
    z = np.array([r.whitened for r in got])
    assert np.abs(np.cov(z.T, bias=True) - np.eye(z.shape[1])).max() < 1e-6
    assert whitening.identity_error(white, z.shape[1]) < 1e-6
    n, sums = len(x), x.sum(axis=0)
    assert sorted(r.deviation for r in got) == sorted(((n * x - sums) ** 2).sum(axis=1).tolist())


def test_equal_vectors_and_none_have_no_components(spark):
    table = spark.createDataFrame([(i, [0.5, 0.25], "") for i in range(5)], SCHEMA)
    rows = whitening.whole_numbers(table)
    white = whitening.whiten(rows, whitening.fit(rows)).collect()
    assert [(r.deviation, r.whitened) for r in white] == [(0, [])] * 5
    none = whitening.whole_numbers(table.limit(0))
    assert whitening.whiten(none, whitening.fit(none)).count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    table = spark.createDataFrame([(0, [0.0], ""), (1, [2.5e6], ""), (2, [2.5e6], "")], SCHEMA)
    rows = whitening.whole_numbers(table)
    assert {r.vec_id: r.deviation for r in whitening.whiten(rows, whitening.fit(rows)).collect()} == {0: None, 1: 2560000000**2, 2: 2560000000**2}
