"""Whitening against numpy's own eigenvectors, on small vectors made up for the tests."""

import numpy as np
import pytest

from tallyworks.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, steps string"  # two names the operator uses itself


def frame(spark, rows):
    return spark.createDataFrame([(vec_id, vector, 1, None) for vec_id, vector in rows], SCHEMA)


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(1).normal(size=(80, 12)),
    np.random.default_rng(2).normal(size=(80, 10)) * 10.0 ** -np.arange(10),
    np.random.default_rng(3).normal(size=(80, 2)) @ np.random.default_rng(4).normal(size=(2, 9)),
    np.random.default_rng(5).normal(size=(3, 9)),
    np.diag([5, 5, 5, 5 + 1e-9, 1, 1, 0, 0]),
    np.zeros((4, 4)), np.ones((5, 1)), np.arange(10.0).reshape(5, 2),
])
def test_directions_match_numpy(matrix):
    size = matrix.shape[1]
    triangle = np.linalg.qr(np.vstack([matrix, np.zeros((size, size))]), mode="r")
    values, vectors = whitening.directions(triangle, size)
    expected = np.zeros(size)
    found = np.linalg.svd(matrix, compute_uv=False)
    expected[:len(found)] = found ** 2
    assert np.allclose(values, expected, rtol=1e-12, atol=1e-26 * (1 + expected[0]))
    assert vectors.shape[1] == np.linalg.matrix_rank(matrix)
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values[:vectors.shape[1]], atol=1e-12 * (1 + expected[0]))


def test_whitened_rows(spark):
    random = np.random.default_rng(6)
    rows = [(i, (random.normal(size=6) * (1, 2, 3, 4, 5, 6)).tolist()) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(50)] + [(None, rows[1][1]), (3, rows[3][1])]  # copies carry no weight
    bad = [(200, None), (201, []), (202, [1.0, None] * 3), (203, [float("nan")] * 6), (204, [float("-inf")] * 6)]
    steps = np.floor(256 * np.array([vector for _, vector in rows], np.float32).astype(float)).astype(np.int64)
    fit = np.unique(steps, axis=0)
    n, total = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = np.abs((steps - total / n) @ vectors[:, :4] / np.sqrt(values[:4]))

    found = whitening.whiten(frame(spark, rows + bad)).toPandas()
    assert len(found) == 4 * len(rows) and (found.n == n).all() and found.identity_error.max() < 1e-10
    key = lambda values: sorted((-1 if vec_id is None or vec_id != vec_id else vec_id, component, round(value, 6))
                                for vec_id, component, value in values)
    assert key(zip(found.vec_id, found.component, found.whitened.abs())) == key(
        (vec_id, k + 1, own[k]) for (vec_id, _), own in zip(rows, expected) for k in range(4))
    assert set(map(int, found.deviation)) == set(((n * steps - total) ** 2).sum(1).tolist())
    assert np.allclose(found.groupby("component").explained.first(), values[:4] / values.sum())
    signs = found[found.vec_id.isin([0, 100])].pivot(index="vec_id", columns="component", values="whitened")
    assert (signs.loc[0] == signs.loc[100]).all()


def test_large_deviations_stay_exact(spark):
    found = whitening.whiten(frame(spark, [(1, [2.0 ** 40, 0.0]), (2, [0.0, 1.0])])).collect()
    assert {row.vec_id: int(row.deviation) for row in found} == dict.fromkeys((1, 2), 2 ** 96 + 2 ** 16)


def test_nothing_to_whiten(spark):
    assert whitening.whiten(frame(spark, [])).collect() == []
    assert whitening.whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    with pytest.raises(ValueError):
        whitening.whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0])]))
