"""Principal component analysis of eight numeric application columns.

Input: labelled clients with all eight columns present, centred, not scaled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import pca
from creditlens.plans.model_input import ID, LABEL, PCA_COLUMNS, pca_input
from creditlens.sources.tables import read_table


def _fit(spark: SparkSession, data_dir: str) -> tuple[DataFrame, pca.PcaModel]:
    rows = pca_input(read_table(spark, data_dir, "application"))
    return rows, pca.fit_pca(rows, PCA_COLUMNS)


def pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvector entries, eigenvalues and column means of every component."""
    _, model = _fit(spark, data_dir)
    return pca.components_frame(spark, model)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores F1..F8 of every input client, with its label."""
    rows, model = _fit(spark, data_dir)
    return pca.project(rows, model, keep=[ID, LABEL])


def pca_scree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalue and explained inertia of each component."""
    _, model = _fit(spark, data_dir)
    return pca.scree_frame(spark, model)


def pca_component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of leading components worth keeping, and that number rounded down to even."""
    _, model = _fit(spark, data_dir)
    leading, kept = pca.component_count(model)
    return spark.createDataFrame([(leading, kept)], "leading int, kept int")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation-circle coordinates of each column on each component."""
    _, model = _fit(spark, data_dir)
    return pca.loadings_frame(spark, model)


def pca_factor_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bounds and variance percentages of the first factor plane."""
    rows, model = _fit(spark, data_dir)
    return pca.factor_plane(pca.project(rows, model), model)


def pca_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis in one table, one row per (component, column).

    Basis (loading, mean), spectrum (eigenvalue, inertia, cumulative), the
    component count (kept = within the even number of leading components),
    circle coordinate, and the component's score range.
    """
    rows, model = _fit(spark, data_dir)
    scores = pca.project(rows, model)
    bounds = scores.agg(*[f(F.col(f"F{k + 1}")) for k in range(model.p) for f in (F.min, F.max)]).first()
    _, kept = pca.component_count(model)
    out = []
    cumulative = np.cumsum(model.inertia)
    root = np.sqrt(model.scaled_eigenvalues)
    for k in range(model.p):
        for j, c in enumerate(model.columns):
            out.append((
                k + 1, c, float(model.vectors[j, k]), float(model.means[j]),
                float(model.scaled_eigenvalues[k]), float(model.inertia[k]), float(cumulative[k]),
                k + 1 <= kept, float(model.vectors[j, k] * root[k]),
                float(bounds[2 * k]), float(bounds[2 * k + 1]),
            ))
    return spark.createDataFrame(
        out,
        "component int, column_name string, loading double, mean double, eigenvalue double, inertia double, "
        "cumulative double, kept boolean, coordinate double, min_score double, max_score double",
    )
