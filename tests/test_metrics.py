"""Metrics of a scored set against brute-force NumPy versions.

Scores are drawn with many ties and split over many partitions, so the
bucketed running sums are exercised across bucket edges.
"""

from __future__ import annotations

import numpy as np
import pytest

from creditlens.operators import metrics


def _scored(spark, n=3000, seed=3, distinct=40):
    rng = np.random.default_rng(seed)
    label = rng.integers(0, 2, n)
    score = np.round(rng.random(n) * 0.6 + label * 0.3, 2)
    score = np.floor(score * distinct) / distinct
    pred = (score >= 0.5).astype(int)
    rows = [(int(i), int(y), int(p), float(s)) for i, (y, p, s) in enumerate(zip(label, pred, score))]
    df = spark.createDataFrame(rows, "id long, label int, prediction int, score double").repartition(13)
    return df, label, pred, score


def _auc(label, score):
    pos, neg = score[label == 1], score[label == 0]
    gt = (pos[:, None] > neg[None, :]).sum()
    eq = (pos[:, None] == neg[None, :]).sum()
    return (gt + 0.5 * eq) / (len(pos) * len(neg))


def _average_precision(label, score):
    total = 0.0
    P = label.sum()
    for s in np.unique(score):
        at = score >= s
        tp = (label[at] == 1).sum()
        fp = (label[at] == 0).sum()
        gain = (label[score == s] == 1).sum() / P
        total += gain * tp / (tp + fp)
    return total


def test_confusion_and_cost(spark):
    df, y, p, _ = _scored(spark)
    r = metrics.confusion_matrix(df).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (
        int(((y == 0) & (p == 0)).sum()), int(((y == 0) & (p == 1)).sum()),
        int(((y == 1) & (p == 0)).sum()), int(((y == 1) & (p == 1)).sum()),
    )
    c = metrics.business_cost(df, training_rows=10_000).first()
    assert c["cost"] == pytest.approx((0.9 * r["fn"] + 0.1 * r["fp"]) / 10_000)
    assert c["cost_per_row"] == pytest.approx((0.9 * r["fn"] + 0.1 * r["fp"]) / len(y))


def test_roc_auc_and_average_precision(spark):
    df, y, _, s = _scored(spark)
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(_auc(y, s), abs=1e-12)
    assert metrics.average_precision(df).first()["average_precision"] == pytest.approx(_average_precision(y, s), abs=1e-12)


def test_curves_are_monotone_and_end_right(spark):
    df, y, _, s = _scored(spark)
    roc = metrics.roc_curve(df).toPandas().sort_values(["fpr", "tpr"])
    assert roc["tpr"].is_monotonic_increasing
    assert roc.iloc[0][["fpr", "tpr"]].tolist() == [0.0, 0.0]
    assert roc.iloc[-1][["fpr", "tpr"]].tolist() == [1.0, 1.0]
    assert len(roc) == len(np.unique(s)) + 1
    pr = metrics.pr_curve(df).toPandas()
    assert pr["recall"].max() == 1.0
    assert ((pr["threshold"].isna()) & (pr["precision"] == 1.0) & (pr["recall"] == 0.0)).sum() == 1


def test_binned_auc_is_close(spark):
    df, y, _, s = _scored(spark)
    approx = metrics.roc_auc_binned(df, bins=1000).first()[0]
    assert approx == pytest.approx(_auc(y, s), abs=0.01)


def test_one_class_gives_null_auc_and_four_counts(spark):
    df = spark.createDataFrame([(0, 0, 0.1), (0, 1, 0.7)], "label int, prediction int, score double")
    assert metrics.roc_auc(df).first()["auc"] is None
    r = metrics.confusion_matrix(df).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (1, 1, 0, 0)
