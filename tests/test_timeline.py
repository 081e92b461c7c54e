"""Settlement of instalments and the monthly panel, against DuckDB and rows worked out by hand."""

from __future__ import annotations

import os

import pytest

from creditlens.operators import timeline
from creditlens.operators.timeline import settlements
from creditlens.plans import feature_jobs, reference_sql
from creditlens.sources.tables import CREDIT_TABLES, DECLARED_SCHEMAS
from oracle import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    ("job", "key"),
    [
        (feature_jobs.installment_settlement, ["SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT"]),
        (feature_jobs.client_month_panel, ["SK_ID_CURR", "MONTHS_BALANCE"]),
    ],
)
def test_equal_to_sql(spark, data_root, folder, job, key):
    data_dir = os.path.join(data_root, folder)
    want = duckdb_frame(reference_sql.all_sql()[job.__name__], data_dir, CREDIT_TABLES)
    found = job(spark, data_dir).toPandas()
    assert len(found) > 0 and not found.duplicated(key).any()
    assert_same_rows(found, want, key)


def test_instalments_paid_in_parts(spark):
    def row(number, day, due, paid, version=1.0):
        return (1, 7, version, number, -100, day, due, paid)

    rows = [
        *[row(1, -105, 30.0, 10.0)] * 2,  # delivered twice
        row(1, -98, 30.0, 10.0), row(1, -98, 30.0, 9.996, 2.0), row(1, -90, 30.0, 5.0),
        row(2, None, 8.0, 8.0), row(2, -101, 8.0, float("nan")),
        row(3, -120, None, 5.0), row(3, -110, float("nan"), 5.0),
        row(4, -104, 6.0, 6.0),
    ]
    found = {r.NUM_INSTALMENT_NUMBER: tuple(r)[3:] for r in settlements(spark.createDataFrame(rows, DECLARED_SCHEMAS["installments_payments"])).collect()}
    assert found == {
        1: (30.0, 4, pytest.approx(34.996), -98, 2),
        2: (8.0, 0, 0.0, None, None),
        3: (None, 2, 10.0, None, None),
        4: (6.0, 1, 6.0, -104, 0),
    }


def test_panel_has_more_tasks_for_more_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(timeline, "TASK_ROWS", 2, raising=False)
    months = [{"SK_ID_PREV": i % 3, "SK_ID_CURR": i % 3, "MONTHS_BALANCE": -(i // 3), "SK_DPD": i} for i in range(600)]
    given = {"pos_cash_balance": months, "application": [{"SK_ID_CURR": 0}, {"SK_ID_CURR": 2}]}
    names = ["application", "pos_cash_balance", "credit_card_balance", "bureau", "bureau_balance"]
    panel = timeline.month_panel(*[spark.createDataFrame(given.get(name, []), DECLARED_SCHEMAS[name]) for name in names])
    panel.explain()
    assert ", 301), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert {(r.SK_ID_CURR, r.MONTHS_BALANCE, r.pos_loans, r.dpd_max) for r in panel.collect()} == {(i % 3, -(i // 3), 1, i) for i in range(600) if i % 3 != 1}
