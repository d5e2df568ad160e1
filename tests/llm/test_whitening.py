"""Whitened embeddings against numpy on all rows at once."""

import numpy as np

from carelake.llm.whitening import whiten


def test_equals_numpy_and_counts_repeated_vectors_once(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 6)) @ np.diag([3, 2, 1, 0.5, 0.2, 0.1])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(1000 + i, vectors[7].tolist(), 1) for i in range(200)]
    got = {r.vec_id: r for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int"), 3).collect()}
    whole = np.floor(256 * vectors).astype(np.int64)
    n, sums = len(whole), whole.sum(0)
    centred = whole - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ directions / np.sqrt(values))[:, ::-1][:, :3]
    found = np.array([got[i].whitened for i in range(300)])
    assert np.allclose(np.abs(found), np.abs(want)) and np.allclose(np.cov(found.T, bias=True), np.eye(3))
    assert np.allclose(got[0].explained, values[::-1][:3] / values.sum())
    assert len(got) == 500 and got[1100].whitened == got[7].whitened and got[0].identity_error < 1e-9
    assert [got[i].deviation for i in range(300)] == ((n * whole - sums) ** 2).sum(1).tolist() and got[0].n == n


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (None, [1.0]), (3, None), (4, [float("nan"), 0.0]), (5, []), (6, [1.0, 2.0]),
            (7, [None, 1.0]), (8, [float("-inf"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = whiten(table).collect()
    assert sorted((r.vec_id or 0, r.n, r.deviation) for r in got) == [(0, 2, 512 ** 2), (1, 2, 512 ** 2), (6, 2, 512 ** 2)]
    assert all(np.isclose(abs(r.whitened[0]), 1) and len(r.whitened) == 1 for r in got)
    assert whiten(table.limit(0)).count() == 0
    assert [r.whitened for r in whiten(table.where("vec_id in (1, 6)")).collect()] == [[], []]


def test_values_too_large_for_a_long(spark):
    table = spark.createDataFrame([(i, [1e9 * i, 1.0]) for i in range(3)], "vec_id long, embedding array<double>")
    assert {r.vec_id: r.deviation for r in whiten(table).collect()}[2] is None
