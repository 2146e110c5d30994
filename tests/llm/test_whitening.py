"""Whitening against an eigendecomposition of the exact covariance. All vectors are made up for the test."""

import numpy as np
import pytest

from ledgerhouse.llm import queries, whitening


def _fit(spark, rows, kind="double"):
    frame = whitening.usable_rows(spark.createDataFrame([(v,) for v in rows], f"v array<{kind}>"), "v").repartition(3)
    return frame, whitening.fit_whitening(frame, "v", *whitening.vector_sums(frame, "v"))


def test_components_match_the_covariance(spark):
    draw = np.random.default_rng(1)
    x = np.floor(draw.normal(size=(400, 12)) * np.geomspace(1, 3000, 12)).astype(np.int64) @ draw.integers(-3, 4, (12, 12)) + 10**9
    frame, fitted = _fit(spark, x.tolist(), "long")
    assert fitted.n == 400
    centred = (x * 400 - x.sum(0)) / 400
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    # The least value of a plain eigendecomposition is off by the condition number, 1e7, times 1e-16.
    assert fitted.variances == pytest.approx(values[::-1], rel=1e-8)
    assert np.abs(np.sum(fitted.components * vectors[:, ::-1], axis=0)) == pytest.approx(np.ones(12), abs=1e-9)
    assert fitted.total_variance == pytest.approx(values.sum())
    got = np.array([r[0] for r in frame.select(whitening.whiten(frame["v"], fitted)).collect()])
    assert np.cov(got.T, bias=True) == pytest.approx(np.eye(12), abs=1e-8)
    assert whitening.identity_error(frame, "v", fitted) < 1e-8


def test_nearly_dependent_columns_stay_orthogonal(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(300, 3))
    x = np.column_stack([x, x[:, 0] + 1e-7 * draw.normal(size=300), x[:, 1] * 2, np.full(300, 5.0)])
    frame, fitted = _fit(spark, x.tolist())
    assert len(fitted.variances) == 4  # one column repeats another and one is constant
    assert whitening.identity_error(frame, "v", fitted) < 1e-6


def test_unusable_rows_and_rows_without_variance(spark):
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    frame, fitted = _fit(spark, odd + [[1.0, 2.0], [3.0, 2.0], [3.0, 2.0]])
    assert (fitted.n, fitted.components.shape) == (3, (2, 1))
    assert sorted(round(r[0][0] * fitted.components[0, 0], 6) for r in frame.select(whitening.whiten(frame["v"], fitted)).collect()) == [-1.414214, 0.707107, 0.707107]
    for rows in ([[4.0, 4.0]] * 3, odd[:2], []):
        frame, fitted = _fit(spark, rows)
        assert [r[0] for r in frame.select(whitening.whiten(frame["v"], fitted)).collect()] == [[]] * fitted.n
        assert whitening.identity_error(frame, "v", fitted) == 0.0


def test_query_returns_exact_deviations(spark, tmp_path):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(50, 10)).astype(np.float32)
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)] + [(50, None, 1), (51, [None] * 10, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    x = [[int(np.floor(1024 * float(c))) + 100_000 for c in v] for v in vectors]
    sums = [sum(c) for c in zip(*x)]
    exact = [sum((50 * a - s) ** 2 for a, s in zip(v, sums)) for v in x]
    assert len(got) == 50 * 8 and {r.component for r in got} == set(range(1, 9))
    assert all(r.deviation == exact[r.vec_id] and r.n == 50 and r.identity_error < 1e-9 for r in got)
