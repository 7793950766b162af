"""Whitening against a direct eigendecomposition of the covariance."""

import numpy as np
import pytest

from candlelake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "x", 1) for k, v in enumerate(vectors)], SCHEMA)


def expected(vectors, wanted=4):
    x = np.floor(256 * np.array(vectors, dtype=np.float32).astype(float))
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    e, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    e, components = e[::-1][:wanted], components[:, ::-1][:, :wanted]
    return n, np.square(n * x - sums).sum(axis=1), (x - sums / n) @ components / np.sqrt(e), e / np.cov(distinct.T, bias=True).trace()


def check(spark, vectors, rows, components=4):
    got = sorted(rows, key=lambda r: (r["vec_id"], r["component"]))
    n, deviation, white, explained = expected(vectors, components)
    assert len(got) == len(vectors) * components
    mine = np.array([r["whitened"] for r in got]).reshape(-1, components)
    for k in range(components):
        assert min(np.abs(mine[:, k] - sign * white[:, k]).max() for sign in (1, -1)) < 1e-9
        assert got[k]["explained"] == pytest.approx(explained[k], rel=1e-9)
    assert [int(r["deviation"]) for r in got[::components]] == deviation.astype(int).tolist()
    assert {r["n"] for r in got} == {n} and got[0]["identity_error"] < 1e-9


def test_matches_direct_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((150, 9)) * np.linspace(3, 1, 9)).round(3).tolist()
    vectors += vectors[:1] * 50  # copies count once in the fit
    check(spark, vectors, whitening.whitened(table(spark, vectors)).collect())


def test_repeated_variances_and_low_rank(spark):
    # the corners of a cube: all variances are equal, so any directions do, but there are three
    corners = [[float(a), float(b), float(c), 0.0] for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    rows = whitening.whitened(table(spark, corners)).collect()
    assert {r["component"] for r in rows} == {1, 2, 3}
    assert all(r["explained"] == pytest.approx(1 / 3) and r["identity_error"] < 1e-9 for r in rows)
    line = [[k / 2, k / 4, 0.0] for k in range(9)]
    check(spark, line, whitening.whitened(table(spark, line)).collect(), components=1)


def test_a_few_steps_do_where_the_rest_is_small(spark, monkeypatch):
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((300, 30)) * np.concatenate([[90, 60, 40, 25], np.full(26, 0.5)])).tolist()
    steps = []
    settled = whitening.settled
    monkeypatch.setattr(whitening, "settled", lambda *a: steps.append(1) or settled(*a))
    check(spark, vectors, whitening.whitened(table(spark, vectors)).collect())
    assert len(steps) < 22


def test_unusable_vectors_and_empty_tables(spark):
    good = [[1.0, 2.0], [2.0, 1.0], [4.0, 4.5]]
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    rows = whitening.whitened(table(spark, good + odd)).collect()
    assert {r["vec_id"] for r in rows} == {0, 1, 2}
    for vectors in ([], odd[:5], [[1.0, 2.0]] * 3):
        assert whitening.whitened(table(spark, vectors)).count() == 0


def test_deviations_are_exact_beyond_longs():
    model = whitening.Whitening(10 ** 9, [5, -7], np.eye(2), np.ones(2), np.ones(2))
    x = np.array([[10 ** 6, -3]])
    assert whitening.deviations(x, model) == [(10 ** 15 - 5) ** 2 + (-3 * 10 ** 9 + 7) ** 2]
