"""Folds, hold-out split and SMOTE: properties and a brute-force neighbour check."""

from __future__ import annotations

import numpy as np
import pandas as pd

from creditlens.operators import sampling


def _points(spark, n=300, minority=60, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = np.zeros(n, dtype=int)
    y[:minority] = 1
    x[:minority] += 2.0
    rows = [(int(i) * 7 + 3, int(y[i]), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "id long, label int, a double, b double, c double").repartition(7)


def test_folds_partition_rows_and_ignore_partitioning(spark):
    df = _points(spark)
    one = sampling.kfold_assign(df, "id", 5, 42).select("id", "fold").toPandas().sort_values("id")
    two = sampling.kfold_assign(df.repartition(3), "id", 5, 42).select("id", "fold").toPandas().sort_values("id")
    assert one["id"].is_unique and len(one) == 300
    assert set(one["fold"]) == {0, 1, 2, 3, 4}
    assert one["fold"].tolist() == two["fold"].tolist()


def test_holdout_share(spark):
    df = spark.range(20_000).withColumnRenamed("id", "k")
    share = sampling.holdout_split(df, "k", 0.2, 7).where("split = 'test'").count() / 20_000
    assert abs(share - 0.2) < 0.02


def test_exact_neighbours_match_brute_force(spark):
    df = _points(spark).where("label = 1")
    pdf = df.toPandas().sort_values("id").reset_index(drop=True)
    got = sampling.nearest_neighbours(df, "id", ["a", "b", "c"], k=5, block_rows=16).toPandas()
    x = pdf[["a", "b", "c"]].to_numpy()
    ids = pdf["id"].to_numpy()
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    for i, pid in enumerate(ids):
        order = sorted((d[i, j], ids[j]) for j in range(len(ids)) if j != i)[:5]
        mine = got[got["id"] == pid].sort_values("rank")["neighbour_id"].tolist()
        assert mine == [o[1] for o in order]


def test_closest_rows_are_exact_where_rounding_hides_distances():
    rng = np.random.default_rng(4)
    x = rng.integers(0, 4, (90, 3)) * 1e-3 + [0, 1e9, 0]  # many copies, and distances far below the numbers' size
    x[:40, 1] = -1e9
    own = np.eye(90, dtype=bool)
    query, reference, d2 = sampling._closest(x, x, own, 5)
    want = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    want[own] = np.inf
    order = np.argsort(want, axis=1, kind="stable")[:, :5]
    assert query.tolist() == np.repeat(np.arange(90), 5).tolist() and reference.tolist() == order.ravel().tolist()
    assert np.array_equal(d2, np.take_along_axis(want, order, axis=1).ravel())


def test_few_huge_rows_do_not_make_all_pairs_worked_out(monkeypatch):
    x = np.random.default_rng(6).standard_normal((200, 5))
    x[:3] *= 1e12
    pairs, nonzero = [], np.nonzero
    monkeypatch.setattr(sampling.np, "nonzero", lambda a: pairs.append(np.count_nonzero(a)) or nonzero(a))
    query, reference, _ = sampling._closest(x, x, np.eye(200, dtype=bool), 5)
    want = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1) + np.diag(np.full(200, np.inf))
    assert reference.reshape(200, 5)[3:].tolist() == np.argsort(want, axis=1)[3:, :5].tolist() and query.tolist() == np.repeat(np.arange(200), 5).tolist()
    assert pairs[0] < 2000  # of 39,800


def test_smote_balances_and_interpolates(spark):
    df = _points(spark)
    out = sampling.smote(df, "id", "label", ["a", "b", "c"], k=5, seed=42, block_rows=32).toPandas()
    counts = out.groupby("label").size()
    assert counts[0] == counts[1] == 240
    assert out["row_id"].is_unique
    assert out.loc[~out["synthetic"], "row_id"].max() < out.loc[out["synthetic"], "row_id"].min()
    src = df.toPandas().set_index("id")
    syn = out[out["synthetic"]]
    assert set(syn["parent_id"]).issubset(set(src.index[src["label"] == 1]))
    for _, r in syn.head(50).iterrows():
        p = src.loc[r["parent_id"], ["a", "b", "c"]].to_numpy()
        q = src.loc[r["neighbour_id"], ["a", "b", "c"]].to_numpy()
        v = r[["a", "b", "c"]].to_numpy(dtype=float)
        lo, hi = np.minimum(p, q) - 1e-9, np.maximum(p, q) + 1e-9
        assert ((v >= lo) & (v <= hi)).all()


def test_smote_is_stable_under_repartition(spark):
    df = _points(spark)
    a = sampling.smote(df, "id", "label", ["a", "b", "c"], seed=42).toPandas().sort_values("row_id").reset_index(drop=True)
    b = sampling.smote(df.repartition(2), "id", "label", ["a", "b", "c"], seed=42).toPandas().sort_values("row_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_approximate_smote_balances(spark):
    df = _points(spark)
    out = sampling.smote(df, "id", "label", ["a", "b", "c"], k=5, seed=42, approximate=True, block_rows=32).toPandas()
    counts = out.groupby("label").size()
    assert counts[0] == counts[1]
