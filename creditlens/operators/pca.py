"""Principal component analysis of centred (optionally standardised) columns.

The covariance matrix is the only thing that reaches the Spark driver: one
distributed aggregate computes the means and the p(p+1)/2 sample covariances
(Spark's online, numerically stable ``covar_samp``); NumPy's ``eigh`` then
decomposes the p x p matrix. Scores are plain Column arithmetic with the
eigenvectors as literals, so projecting stays inside whole-stage codegen.

Conventions: eigenvalues use the n - 1 divisor and are sorted descending; each
eigenvector's largest-magnitude entry is made positive so results are stable.
The "scaled" eigenvalues and inertia multiply by (n - 1) / n, as the factor map
reports them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import col


@dataclass(frozen=True)
class PcaModel:
    columns: list[str]
    means: np.ndarray
    scales: np.ndarray
    eigenvalues: np.ndarray  # sample-covariance eigenvalues, descending
    vectors: np.ndarray  # vectors[:, k] is component k + 1
    n: int

    @property
    def p(self) -> int:
        return len(self.columns)

    @property
    def scaled_eigenvalues(self) -> np.ndarray:
        return self.eigenvalues * (self.n - 1) / self.n

    @property
    def inertia_plain(self) -> np.ndarray:
        total = self.eigenvalues.sum()
        return self.eigenvalues / total if total > 0 else np.zeros(self.p)

    @property
    def inertia(self) -> np.ndarray:
        return self.inertia_plain * (self.n - 1) / self.n


def fit_pca(df: DataFrame, columns: Sequence[str], standardize: bool = False) -> PcaModel:
    """Fit all p components from one aggregate over ``df`` (rows with NULLs must be removed first)."""
    cols = list(columns)
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(col(c)).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [
        F.covar_samp(col(cols[i]).cast("double"), col(cols[j]).cast("double")).alias(f"c{i}_{j}")
        for i in range(p) for j in range(i, p)
    ]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n < 2:
        raise ValueError("PCA needs at least two rows")
    means = np.array([row[f"m{i}"] for i in range(p)], dtype=float)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    scales = np.ones(p)
    if standardize:
        sd = np.sqrt(np.diag(cov))
        scales = np.where(sd > 0, sd, 1.0)
        cov = cov / np.outer(scales, scales)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = np.clip(values[order], 0.0, None)
    vectors = vectors[:, order]
    for k in range(p):
        j = int(np.argmax(np.abs(vectors[:, k])))
        if vectors[j, k] < 0:
            vectors[:, k] = -vectors[:, k]
    return PcaModel(cols, means, scales, values, vectors, n)


def components_frame(spark: SparkSession, model: PcaModel) -> DataFrame:
    """(component, column_name, loading, eigenvalue, mean): the fitted basis as a table."""
    rows = [
        (k + 1, c, float(model.vectors[j, k]), float(model.eigenvalues[k]), float(model.means[j]))
        for k in range(model.p) for j, c in enumerate(model.columns)
    ]
    return spark.createDataFrame(rows, "component int, column_name string, loading double, eigenvalue double, mean double")


def project(df: DataFrame, model: PcaModel, keep: Sequence[str] = (), prefix: str = "F") -> DataFrame:
    """Scores F1..Fp of every row: the centred (scaled) row dotted with each eigenvector."""
    centred = [(col(c).cast("double") - float(model.means[j])) / float(model.scales[j]) for j, c in enumerate(model.columns)]
    scores = []
    for k in range(model.p):
        expr = F.lit(0.0)
        for j in range(model.p):
            expr = expr + centred[j] * float(model.vectors[j, k])
        scores.append(expr.alias(f"{prefix}{k + 1}"))
    return df.select(*[col(c) for c in keep], *scores)


def scree_frame(spark: SparkSession, model: PcaModel) -> DataFrame:
    """Per component: scaled eigenvalue, scaled and plain inertia, cumulative scaled inertia."""
    cumulative = np.cumsum(model.inertia)
    rows = [
        (k + 1, float(model.scaled_eigenvalues[k]), float(model.inertia[k]), float(model.inertia_plain[k]), float(cumulative[k]))
        for k in range(model.p)
    ]
    return spark.createDataFrame(rows, "component int, eigenvalue double, inertia double, inertia_plain double, cumulative double")


def component_count(model: PcaModel) -> tuple[int, int]:
    """Leading components with scaled inertia >= 1/p (stopping at the first below), and that rounded down to even."""
    leading = 0
    for value in model.inertia:
        if value >= 1.0 / model.p:
            leading += 1
        else:
            break
    return leading, leading - leading % 2


def loadings_frame(spark: SparkSession, model: PcaModel) -> DataFrame:
    """Correlation-circle coordinates: eigenvector entry x sqrt(scaled eigenvalue)."""
    root = np.sqrt(model.scaled_eigenvalues)
    rows = [
        (k + 1, c, float(model.vectors[j, k] * root[k]))
        for k in range(model.p) for j, c in enumerate(model.columns)
    ]
    return spark.createDataFrame(rows, "component int, column_name string, coordinate double")


def factor_plane(scores: DataFrame, model: PcaModel, first: int = 1) -> DataFrame:
    """Score bounds of components ``first`` and ``first + 1`` and their variance percentages."""
    a, b = f"F{first}", f"F{first + 1}"
    bounds = scores.agg(F.min(a), F.max(a), F.min(b), F.max(b)).first()
    pct = [float(100.0 * model.inertia_plain[first - 1]), float(100.0 * model.inertia_plain[first])]
    spark = scores.sparkSession
    rows = [(first, bounds[0], bounds[1], pct[0]), (first + 1, bounds[2], bounds[3], pct[1])]
    return spark.createDataFrame(rows, "axis int, min_score double, max_score double, percent double").withColumn(
        "percent", F.bround("percent", 1)
    )
