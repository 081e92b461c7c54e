"""Category shares, exports and metrics on small made-up tables."""

from __future__ import annotations

import math

from creditlens.operators.categories import category_shares
from creditlens.operators.metrics import roc_auc
from creditlens.plans.feature_jobs import export_csv, read_export
from creditlens.session import job_dir


def test_shares_tell_levels_apart_by_exact_text(spark):
    rows = [(1, "A", "x"), (1, "a", None), (2, "nan", "x"), (None, "b", "x"), (2, None, "x")]
    found = category_shares(spark.createDataFrame(rows, "id long, kind string, state string"), "id", ["kind", "state"])
    got = {(r.id, r.column_name, r.value): r.share for r in found.collect()}
    assert {k[1:]: v for k, v in got.items() if k[0] == 1} == {
        ("kind", "A"): 0.5, ("kind", "a"): 0.5, ("kind", "nan"): 0.0, ("kind", "b"): 0.0, ("state", "x"): 0.5, ("state", "nan"): 0.5
    }
    assert got[2, "kind", "nan"] == 1.0 and len(got) == 12


def test_export_reads_back_the_same(spark):
    texts = [" a ", "", None, 'say "hi", ok', "two\nlines", "back\\slash", '"', "x,y"]
    numbers = [0.1, None, math.inf, -math.inf, 1e-300, 1 / 3, -0.0, 12345678.9]
    rows = list(zip(range(8), texts, numbers, strict=True))
    table = spark.createDataFrame(rows, "id int, name string, amount double")
    back = read_export(spark, export_csv(table, job_dir(spark, "export-test")), table.schema)
    assert sorted(map(tuple, back.collect())) == rows


def test_ranking_area_without_rows(spark):
    assert roc_auc(spark.createDataFrame([], "label int, score double")).first()[0] is None
