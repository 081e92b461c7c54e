"""Jobs that check deliveries, links, distributions and thresholds, against DuckDB, NumPy or the source tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.operators.categories import outcome_rates
from creditlens.operators.correlation import correlations
from creditlens.operators.links import link_report
from creditlens.operators.metrics import cheapest_threshold
from creditlens.operators.shift import column_shifts, rounded
from creditlens.plans import evaluation_jobs, load_jobs, profile_jobs, reference_sql
from creditlens.session import job_dir, run_id
from creditlens.sources.delimited import CSV_WRITE
from creditlens.sources.ingest import load_delivery, read_delivery_table, validate
from creditlens.sources.tables import CREDIT_TABLES, declared_schema, read_tables
from oracle import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    ("job", "key"),
    [
        (profile_jobs.history_link_check, ["child_table", "key_column"]),
        (profile_jobs.category_default_rates, ["column_name", "value"]),
        (evaluation_jobs.decision_threshold, None),
    ],
)
def test_equal_to_sql(spark, data_root, folder, job, key):
    data_dir = os.path.join(data_root, folder)
    want = duckdb_frame(reference_sql.all_sql()[job.__name__], data_dir, CREDIT_TABLES)
    assert_same_rows(job(spark, data_dir).toPandas(), want, key)


def test_links_with_planted_faults(spark):
    parent = spark.createDataFrame([(1, 10), (2, 20), (2, 21), (3, None), (4, 40), (None, 50)], "loan long, client long")
    rows = [(1, 10), (1, 11), (1, None), (2, 21), (2, 22), (3, 99), (7, 10), (7, 10), (8, None), (None, 10)]
    children = {"good": spark.createDataFrame([(k, None) for k in (1, 2, 3, 4)], "loan long, client long"), "bad": spark.createDataFrame(rows, "loan long, client long"), "none": parent.where("false")}
    found = {r.child_table: tuple(r)[2:] for r in link_report(parent, children, "loan", owner="client").collect()}
    assert found == {"good": (4, 0, 0, 0, 0, 0), "bad": (10, 1, 3, 2, 1, 2), "none": (0, 0, 0, 0, 4, 0)}


# ------------------------------------------------------------ delimited text


def test_delimited_tables_load_unchanged(spark, data_root):
    tables = read_tables(spark, os.path.join(data_root, "odd"))
    folder, root = (job_dir(spark, name, run_id()) for name in ("delivery-test", "delivery-tables"))
    for name, df in tables.items():
        df.write.options(**CSV_WRITE).csv(f"{folder}/{name}.csv")
    manifest = {r.table_name: r for r in load_delivery(spark, {n: f"{folder}/{n}.csv" for n in CREDIT_TABLES}, root, "csv").collect()}
    keyless = {"application": "SK_ID_CURR", "bureau": "SK_ID_BUREAU", "previous_application": "SK_ID_PREV"}
    for name, df in tables.items():
        loaded = read_delivery_table(spark, root, name)
        given = df.where(F.col(keyless[name]).isNotNull()) if name in keyless else df
        assert loaded.schema.simpleString() == declared_schema(name).simpleString()
        assert manifest[name].rows_read == df.count()
        assert loaded.exceptAll(given).isEmpty() and given.exceptAll(loaded).isEmpty(), name
    totals = {(r.table_name, r.column_name): r for r in load_jobs.load_delimited_tables(spark, folder).collect()}
    assert len(totals) == sum(len(df.columns) for df in tables.values())
    status = totals["bureau_balance", "STATUS"]
    assert (status.rows, status.characters, status.total) == (tables["bureau_balance"].count(),) * 2 + (None,)


def test_broken_lines_are_kept_aside(spark, tmp_path):
    # Made-up lines of a delivery, some deliberately broken.
    text = 'SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n1,-1,"a ""b"", c\nd"\n2,-2\n3,-3,C,more\n4,x,C\n5,1.5,C\n6,-6,""\n7,-7,\n8,-8, é \n'
    (tmp_path / "bureau_balance.csv").write_text(text)
    root = job_dir(spark, "broken-test", run_id())
    load_delivery(spark, {"bureau_balance": str(tmp_path / "bureau_balance.csv")}, root, "csv")
    loaded = {tuple(r) for r in read_delivery_table(spark, root, "bureau_balance").collect()}
    assert loaded == {(1, -1, 'a "b", c\nd'), (6, -6, ""), (7, -7, None), (8, -8, " é ")}
    kept = read_delivery_table(spark, root, "bureau_balance", "quarantine").collect()
    reasons = sorted((r.quarantine_reason, r.raw_record) for r in kept)
    assert [r for r, _ in reasons] == ["unreadable MONTHS_BALANCE"] * 2 + ["wrong number of fields"] * 2
    assert [line for _, line in reasons[2:]] == ["2,-2", "3,-3,C,more"]


def test_values_that_a_cast_would_change(spark):
    rows = spark.createDataFrame([(1.0, "1"), (3.7, "2"), (None, "3"), (math.nan, "4")], "n double, t string")
    checked = validate(rows, spark.createDataFrame([], "n long, t string").schema).collect()
    assert [r.quarantine_reason for r in checked] == [None, "unreadable n", None, "unreadable n"]


# ------------------------------------------------------------ correlations and shifts


def _table(spark, columns: dict):
    rows = [[None if v is None else float(v) for v in row] for row in zip(*columns.values(), strict=True)]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` double" for c in columns)).repartition(3)


def test_correlations_equal_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal(400)
    columns = {"b": x, "a": x + rng.standard_normal(400), "far": 1e9 + x * 3, "C.1": rng.exponential(1e6, 400), "constant": np.full(400, 0.1), "twin": x}
    columns["holes"] = np.where(rng.random(400) < 0.4, np.nan, x - rng.standard_normal(400))
    columns["infinite"] = np.where(rng.random(400) < 0.1, np.inf, rng.standard_normal(400) * 1e-3)
    columns["rarely"] = np.where(np.arange(400) < 398, np.nan, x)
    columns["once"] = [None] * 399 + [1.0]
    columns["noise"] = 0.3 + rng.integers(0, 3, 400) * 5e-17
    columns["mostly constant"] = np.where(np.isnan(columns["holes"]), 7.0, 123456.789)
    found = {(r.column_a, r.column_b): (r.rows, r.correlation) for r in correlations(_table(spark, columns), list(columns)).collect()}
    names = sorted(columns)
    assert set(found) == {(a, b) for a in names for b in names if a < b}
    for (a, b), (n, value) in found.items():
        u, v = (np.array(columns[c], dtype=float) for c in (a, b))
        both = np.isfinite(u) & np.isfinite(v)
        assert n == both.sum()
        flat = n < 2 or min(np.ptp(u[both]), np.ptp(v[both])) < 1e-12
        assert (value is None) if flat else abs(value - np.corrcoef(u[both], v[both])[0, 1]) < 1e-6, (a, b, n, value)


def test_shifts_equal_comparing_every_value(spark):
    rng = np.random.default_rng(4)
    first = rng.random(900) < 0.7
    numbers = {
        "shifted": rng.standard_normal(900) + first, "ties": rng.integers(0, 5, 900), "noise": 0.1 + rng.integers(0, 2, 900) * 1e-14 * first,
        "infinite": np.where(rng.random(900) < 0.2, np.inf, np.where(first, -np.inf, rng.standard_normal(900))),
        "holes": np.where(first & (rng.random(900) < 0.5), np.nan, rng.standard_normal(900)), "one group": np.where(first, 1.0, np.nan), "tiny": rng.random(900) * 1e-7,
    }
    text = [None if x < 0.1 else " a" if x < 0.4 else "a" if x < 0.5 + 0.3 * f else "A" for x, f in zip(rng.random(900), first, strict=True)]
    rows = [(bool(f), t, *map(float, v)) for f, t, *v in zip(first, text, *numbers.values(), strict=True)]
    table = spark.createDataFrame(rows, "g boolean, text string, " + ", ".join(f"`{c}` double" for c in numbers))
    found = {r.column_name: r for r in column_shifts(table, F.col("g"), [*numbers, "text"], range_rows=50).collect()}
    other = {r.column_name: r.shift for r in column_shifts(table, ~F.col("g"), [*numbers, "text"]).collect()}
    assert set(found) == {*numbers, "text"} and found["noise"].shift == found["tiny"].shift == 0.0 and found["one group"].shift is None
    for name, values in numbers.items():
        values = np.array(values, dtype=float)
        a, b = (values[g & ~np.isnan(values)] for g in (first, ~first))
        assert math.isclose(found[name].first_missing, 1 - len(a) / first.sum(), abs_tol=1e-12)
        if name not in ("noise", "tiny", "one group"):
            gap = max(abs((a <= x).mean() - (b <= x).mean()) for x in values[~np.isnan(values)])
            assert math.isclose(found[name].shift, gap, abs_tol=1e-12) and math.isclose(other[name], gap, abs_tol=1e-12), name
    shares = [[np.mean([t == v for t, f in zip(text, first, strict=True) if f == g and t]) for v in (" a", "a", "A")] for g in (True, False)]
    assert math.isclose(found["text"].shift, np.abs(np.subtract(*shares)).sum() / 2, abs_tol=1e-12)


def test_shifts_store_each_value_once(spark, monkeypatch):
    stored, frame = [], type(spark.range(0))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a: stored.append(df.columns) or checkpoint(df, *a))
    rows = [(True, 1.0, None, "a"), (True, math.nan, None, None), (True, 1.0, None, "a"), (False, -0.0, math.nan, "b"), (None, 5.0, 1.0, "c"), (False, 0.0, None, None)]
    table = spark.createDataFrame(rows, "g boolean, x double, none double, text string")
    found = {r.column_name: tuple(r)[1:] for r in column_shifts(table, F.col("g"), ["x", "none", "text"]).collect()}
    assert found == {"x": (1 / 3, 0.0, 1.0), "none": (1.0, 1.0, None), "text": (1 / 3, 0.5, 1.0)}
    assert len(stored) == 1
    one_group = {r.column_name: tuple(r)[1:] for r in column_shifts(table.where("g"), F.col("g"), ["x", "text"]).collect()}
    assert one_group == {"x": (1 / 3, None, None), "text": (1 / 3, None, None)}
    assert column_shifts(table.where("false"), F.col("g"), ["x", "text"]).collect() == []


def test_rounding_to_significant_digits(spark):
    values = [123456789.4, 1234567894.0, -0.00123456789123, 1e-7, 0.0, math.inf, -math.inf, 9.9999999999, None]
    found = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(rounded(F.col("v"))).collect()]
    for value, want in zip(found, [123456789.0, 1234567890.0, -0.00123456789, 0.0, 0.0, math.inf, -math.inf, 10.0, None], strict=True):
        assert value == want if want is None else math.isclose(value, want, rel_tol=1e-14)


# ------------------------------------------------------------ thresholds and rates


def test_cheapest_threshold_equals_a_scan(spark):
    rng = np.random.default_rng(6)
    for n, rate in ((1, 1.0), (60, 0.1), (200, 0.02), (200, 0.5)):
        labels, scores = (rng.random(n) < rate).astype(int), rng.integers(0, 12, n) / 10
        table = spark.createDataFrame(list(zip(labels.tolist(), scores.tolist(), strict=True)), "label int, score double")

        def cost(predicted, labels=labels):
            return int(9 * (labels & ~predicted).sum() + ((1 - labels) & predicted).sum())

        options = [(cost(scores >= t), -t) for t in {*scores.tolist(), math.inf}]
        best, falling = min(options)
        r = cheapest_threshold(table).first()
        assert (r.threshold if r.threshold is not None else math.inf) == -falling and 9 * r.fn + r.fp == best
        assert math.isclose(r.cost_per_row, best / 10 / n) and math.isclose(r.cost_per_row_at_half, cost(scores > 0.5) / 10 / n)
        assert r.tn + r.fp + r.fn + r.tp == n
    assert tuple(cheapest_threshold(table.limit(0)).first()) == (None, 0, 0, 0, 0, None, None)


def test_outcome_rates_keep_texts_apart(spark):
    rows = [(1, "a", None), (0, "a", "n/a"), (1, " a", None), (None, "a", "x"), (0, "A", "")]
    found = {(r.column_name, r.value): (r.clients, r.defaults) for r in outcome_rates(spark.createDataFrame(rows, "y int, k string, l string"), "y").collect()}
    assert found == {("k", "a"): (2, 1), ("k", " a"): (1, 1), ("k", "A"): (1, 0), ("l", None): (2, 2), ("l", "n/a"): (1, 0), ("l", ""): (1, 0)}
