"""Tuning several classifiers on wide rows with missing values."""

from __future__ import annotations

import json

import numpy as np
import pytest

from creditlens.operators import model as ml


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((260, 4))
    labels = (x[:, 0] + 0.4 * rng.standard_normal(260) > 0.9).astype(int)
    x[rng.random(x.shape) < 0.2] = np.nan
    x[5, 1] = np.inf
    table = [(i, int(y), *map(float, v), None) for i, (y, v) in enumerate(zip(labels, x, strict=True))]
    table = spark.createDataFrame(table, "id long, y int, a double, `b.1` double, c double, d double, never double")
    return ml.feature_vectors(table, ["a", "b.1", "c", "d", "never"], ["id", "y"]), x


def test_missing_features_come_from_training_rows(spark, rows):
    table, x = rows
    sets = ml.build_vector_sets(table.where("id >= 60"), table.where("id < 60"), "y", "id")
    clean = np.where(np.isfinite(x), x, np.nan)
    medians = [np.sort(v[~np.isnan(v)])[(np.count_nonzero(~np.isnan(v)) - 1) // 2] for v in clean[60:].T]
    assert np.allclose(sets.medians, [*medians, 0.0])
    test = {r.id: r[ml.VECTOR].toArray() for r in sets.test.collect()}
    assert len(test) == 60 and all(np.allclose(test[i], [*np.where(np.isnan(clean[i]), medians, clean[i]), 0.0]) for i in test)
    held = [r.id for f in range(5) for r in sets.folds.held_out[f].collect()]
    assert sorted(held) == list(range(60, 260)) and sets.folds.rows == 200
    for f in range(5):
        counts = {r.y: r["count"] for r in sets.folds.train[f].groupBy("y").count().collect()}
        own = {r.id for r in sets.folds.held_out[f].collect()}
        train = sets.folds.train[f].where("not synthetic").collect()
        assert counts[0] == counts[1] and own.isdisjoint(r.id for r in train) and len(train) + len(own) == 200


def test_medians_are_exact_however_few_rows_hint_at_them(spark, rows, monkeypatch):
    table, x = rows
    monkeypatch.setattr(ml, "MEDIAN_ROWS", 60, raising=False)
    monkeypatch.setattr(ml.np, "quantile", lambda values, shares: np.array([50.0, 60.0]))  # bounds without any value
    sets = ml.build_vector_sets(table, table.limit(1), "y", "id", folds=2, oversample=False)
    finite = [np.sort(v[np.isfinite(v)]) for v in x.T]
    assert sets.medians == [*[v[(len(v) - 1) // 2] for v in finite], 0.0]
    assert all(rows.storageLevel.useDisk for rows in [sets.train, *sets.folds.train.values()])  # fits read them again and again
    sets.unpersist()
    assert not sets.train.storageLevel.useDisk


def test_large_sets_are_fitted_one_at_a_time(rows, monkeypatch):
    table, _ = rows
    monkeypatch.setattr(ml, "FIT_BYTES", 1, raising=False)
    sets = ml.build_vector_sets(table.where("id >= 60"), table.where("id < 60"), "y", "id", folds=2, oversample=False)
    assert sets.folds.fits_at_once == 1
    assert len(ml.fit_classifier(sets.train, [ml.VECTOR], "y").stages) == 1  # features in one vector need no assembling


def test_candidates_are_judged_on_the_same_rows(spark, rows):
    table, _ = rows
    candidates = [c for c in ml.default_candidates() if c.name != "linear_svc"]
    found = ml.compare_classifiers(table.where("id >= 60"), table.where("id < 60"), candidates, "y", "id", trials=2, folds=3)
    report = {r.classifier: r for r in found.report.collect()}
    assert set(report) == {"logistic_regression", "random_forest"}
    trials = found.trials.collect()
    for name, r in report.items():
        own = [t for t in trials if t.classifier == name]
        assert len(own) == 2 and r.loss == min(t.loss for t in own) and r.best_params == next(t.params for t in own if t.best)
        assert r.tn + r.fp + r.fn + r.tp == 60 and abs(r.cost_per_row - (0.9 * r.fn + 0.1 * r.fp) / 60) < 1e-12
        assert r.best == (name == found.best) and r.auc > 0.6 and json.loads(r.best_params)
    assert len({r.tn + r.fp for r in report.values()}) == 1
    assert report[found.best].loss == min(r.loss for r in report.values())
