"""PCA against NumPy's eigen-decomposition of the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from creditlens.operators import pca


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(11)
    base = rng.normal(size=(500, 4)) @ rng.normal(size=(4, 4))
    rows = [tuple(map(float, r)) for r in base]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(5)
    model = pca.fit_pca(df, ["a", "b", "c", "d"])
    cov = np.cov(base, rowvar=False)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    assert model.eigenvalues == pytest.approx(values[order], rel=1e-9)
    for k in range(4):
        v = vectors[:, order[k]]
        assert abs(float(v @ model.vectors[:, k])) == pytest.approx(1.0, abs=1e-9)
    assert model.inertia.sum() == pytest.approx(499 / 500)
    scores = pca.project(df, model).toPandas().to_numpy()
    assert scores.mean(axis=0) == pytest.approx(np.zeros(4), abs=1e-9)
    assert scores.var(axis=0, ddof=1) == pytest.approx(model.eigenvalues, rel=1e-9)
