"""Whitening against the eigenvectors of the whole covariance."""

import numpy as np

from ingot.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, point int, row string, whitened double"


def _whiten(spark, rows, n_components=16):
    frame = spark.createDataFrame([(i, v, 1, "r", 0.5) for i, v in rows], SCHEMA).repartition(3)
    found = {}
    for r in whitening.whiten_embeddings(frame, n_components).collect():
        found.setdefault(r.vec_id, {})[r.component] = r
    return found


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((400, 40)) * np.linspace(3, 1, 40)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[7][1]) for i in range(50)]
    odd = [(2000, None), (2001, [None] * 40), (2002, [float("nan")] + [0.0] * 39), (2003, [float("-inf")] * 40), (2004, [1.0, 2.0]), (2005, [])]
    got = _whiten(spark, rows + odd, 6)

    points = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(points, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert set(got) == {i for i, _ in rows}
    signs = None
    for i, v in rows:
        point = points[i if i < 1000 else 7]
        mine = np.array([got[i][k].whitened for k in range(1, 7)])
        want = (point - sums / n) @ axes[:, :-7:-1] / np.sqrt(values[:-7:-1])
        signs = np.sign(mine * want) if signs is None else signs
        assert np.allclose(mine, signs * want, atol=1e-9)
        assert all(r.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(point, sums)) and r.n == n and r.identity_error < 1e-9 for r in got[i].values())
    assert np.allclose([got[0][k].explained for k in range(1, 7)], values[:-7:-1] / values.sum(), rtol=1e-9)


def test_few_directions_and_no_rows(spark):
    on_a_line = _whiten(spark, [(i, [0.5 * i, 1.0 * i, 3.0]) for i in range(5)])
    assert {len(r) for r in on_a_line.values()} == {1} and len(on_a_line) == 5
    assert _whiten(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == {}
    assert _whiten(spark, []) == {} and _whiten(spark, [(1, None)]) == {}


def test_deviations_beyond_64_bits_are_null():
    axes = whitening.Axes(2 ** 31, np.zeros(2, np.int64), np.eye(2), np.ones(2), 2.0, 0.0, 1)
    assert whitening._deviations(np.array([[1, 1], [2, 0]]), axes).to_pylist() == [None, None]
    assert whitening._deviations(np.array([[1, 0], [0, 0]]), axes).to_pylist() == [2 ** 62, 0]
