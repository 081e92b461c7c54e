"""Isotonic default probabilities and group outcomes, against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from creditlens.operators.calibration import calibrated
from creditlens.operators.metrics import group_outcomes


def _best_fit(scores, labels):
    """Per labelled score: the highest of the lowest mean labels over all runs of scores around it."""
    order = np.unique(scores)
    n = np.array([np.sum(scores == s) for s in order])
    hits = np.array([labels[scores == s].sum() for s in order])
    fit = {}
    for i, s in enumerate(order):
        fit[s] = max(min(hits[a : b + 1].sum() / n[a : b + 1].sum() for b in range(i, len(order))) for a in range(i + 1))
    return fit


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_probabilities_are_the_best_fit(spark, coalesce):
    rng = np.random.default_rng(4)
    scores = np.round(rng.random(500), 2)
    labels = (rng.random(500) < scores**2).astype(int)
    fit = _best_fit(scores[40:][scores[40:] > 0.1], labels[40:][scores[40:] > 0.1])
    rows = [(i, None if i < 40 or s <= 0.1 else int(y), float(s)) for i, (s, y) in enumerate(zip(scores, labels, strict=True))]
    rows += [(900, None, -5.0), (901, None, 0.505), (902, None, 7.0)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        found = calibrated(spark.createDataFrame(rows, "id long, y int, s double"), "s", "y").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len(rows)
    known = sorted(fit)
    for r in found:
        lower = [s for s in known if s <= r.s]
        assert r.probability == pytest.approx(fit[lower[-1] if lower else known[0]]), r
    assert sum(r.probability for r in found if r.y is not None) == pytest.approx(sum(r.y for r in found if r.y is not None))


def test_without_labels_or_rows(spark):
    df = spark.createDataFrame([(1, None, 0.5), (2, None, 0.7)], "id long, y int, s double")
    assert [r.probability for r in calibrated(df, "s", "y").collect()] == [None, None]
    assert calibrated(df.where("false"), "s", "y").count() == 0


def test_group_outcomes(spark):
    rows = [("a", "x", 1, 1), ("a", "y", 1, 0), ("a", "x", 0, 1), ("b", "x", 0, 0), (None, "x", 0, 0)]
    df = spark.createDataFrame(rows, "g string, h string, label int, prediction int")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in group_outcomes(df, ["g", "h"]).collect()}
    assert found == {
        ("g", "a"): (0, 1, 1, 1, pytest.approx(2 / 3), 1.0, 0.5, pytest.approx(1 / 3)),
        ("g", "b"): (1, 0, 0, 0, 0.0, 0.0, None, 0.0),
        ("g", None): (1, 0, 0, 0, 0.0, 0.0, None, 0.0),
        ("h", "x"): (2, 1, 0, 1, 0.5, pytest.approx(1 / 3), 0.0, pytest.approx(0.1 / 4)),
        ("h", "y"): (0, 0, 1, 0, 0.0, None, 1.0, 0.9),
    }
