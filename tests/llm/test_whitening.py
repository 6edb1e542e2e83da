"""Whitened vectors have unit covariance, also where eigenvalues nearly coincide."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.llm import whitening


@pytest.mark.parametrize("values", [[1.0] * 5, [3, 2, 2, 2 + 1e-13, 1, 0], [0.0] * 3, [4.0], 10.0 ** -np.arange(12), np.repeat([5, 5 + 1e-9, 1], 7)])
def test_eigenvectors_to_double_precision(values):
    size = len(values)
    turn = np.linalg.qr(np.random.RandomState(size).randn(size, size))[0]
    matrix = (turn * np.array(values)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.eigen(matrix)
    assert (np.diff(found) <= 0).all()
    assert np.abs(axes @ axes.T - np.eye(size)).max() < 1e-14
    assert np.abs(matrix @ axes.T - axes.T * found).max() < 1e-14 * max(1, np.abs(matrix).max())


def test_odd_vectors(spark):
    rng = np.random.RandomState(1)
    good = [(i, (1e6 + rng.randn(3) * [3, 2, 0]).tolist(), "x") for i in range(40)]
    odd = [(100, None, "x"), (101, [1.0, None, 2.0], "x"), (102, [1.0, float("nan"), 0.0], "x"), (103, [float("inf"), 0.0, 0.0], "x"), (104, [], "x"), (None, good[0][1], None), good[0]]
    df = spark.createDataFrame(good + odd, "id bigint, vector array<double>, whitened string").repartition(5)
    fitted = whitening.fit_whitening(df, "vector")
    assert fitted.rows == 42 and len(fitted.variances) == 2  # the third dimension never varies
    result = whitening.whiten(df, "id", "vector", fitted)
    rows = result.collect()
    assert sorted(r["id"] for r in rows if r["id"] is not None) == sorted([*range(40), 0])
    scores = np.array([r["whitened"] for r in rows])
    assert np.abs(np.cov(scores.T, ddof=0) - np.eye(2)).max() < 1e-9 and whitening.identity_error(result) < 1e-9
    assert whitening.fit_whitening(df.limit(0), "vector") is None
    assert whitening.whiten(df, "id", "vector", None).count() == 0
    same = df.where("id = 1").withColumn("vector", F.array(F.lit(1.0), F.lit(2.0)))
    assert whitening.fit_whitening(same, "vector").variances.size == 0


def test_lengths_must_agree(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "id int, vector array<double>")
    for parts in (1, 2):
        with pytest.raises(Exception, match="different lengths"):
            whitening.fit_whitening(df.repartition(parts, "id"), "vector")
