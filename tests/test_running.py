"""Running totals and exact quantiles against NumPy, over many small ranges."""

from __future__ import annotations

import numpy as np
import pytest
from creditlens.operators.running import exact_quantiles, running_totals

SHARES = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]


def test_running_totals_cross_ranges(spark):
    rng = np.random.default_rng(1)
    order = rng.permutation(2000)
    rows = [(int(k), int(k % 2), int(w)) for k, w in zip(order, rng.integers(0, 9, 2000), strict=True)]
    df = spark.createDataFrame(rows, "place long, part int, w long").repartition(7)
    for keys in ([], ["part"]):
        found = {r.place: r.w_so_far for r in running_totals(df, "place", ["w"], keys, range_rows=90).collect()}
        total, want = {}, {}
        for place, part, w in sorted(rows):
            part = part if keys else 0
            want[place] = total[part] = total.get(part, 0) + w
        assert found == want
    assert running_totals(df.where("false"), "place", ["w"]).count() == 0


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(2)
    columns = {
        "ties": np.floor(rng.normal(size=3000) * 3),
        "spread": rng.normal(size=3001) * 1e6,
        "constant": np.full(50, 4.5),
        "single": np.array([-1.0]),
        "two": np.array([1.0, 2.0]),
    }
    rows = [(name, float(v)) for name, values in columns.items() for v in values]
    long = spark.createDataFrame(rows, "column_name string, value double").repartition(5)
    found = {r.column_name: (r.n, r.q) for r in exact_quantiles(long, ["column_name"], SHARES, range_rows=100).collect()}
    assert found.keys() == columns.keys()
    for name, values in columns.items():
        assert found[name][0] == len(values)
        assert found[name][1] == pytest.approx(np.quantile(values, SHARES).tolist(), rel=1e-12)
