"""Client features, file ingest and explanations on small tables made up for the tests, with results worked out by hand."""

from __future__ import annotations

from threading import Barrier

import pytest
from pyspark.sql import functions as F
from creditlens.operators.model import fit_classifier
from creditlens.plans import features
from creditlens.sources.tables import MONTHLY_TABLES, declared_schema
from creditlens.streaming.jobs import monthly_balance_ingest_stream, typed_monthly_table

NO_DATE = 365243


def table(spark, name, *rows):
    return spark.createDataFrame(list(rows), declared_schema(name))


def only_row(df, client):
    (row,) = df.where(F.col("SK_ID_CURR") == client).collect()
    return row.asDict()


def test_external_loans(spark):
    bureau = table(
        spark, "bureau",
        {"SK_ID_CURR": 1, "SK_ID_BUREAU": 10, "CREDIT_ACTIVE": "Active", "DAYS_CREDIT": -100, "AMT_CREDIT_SUM": 50.0},
        {"SK_ID_CURR": 1, "SK_ID_BUREAU": 11, "CREDIT_ACTIVE": "Closed", "DAYS_CREDIT": -300, "AMT_CREDIT_SUM": 70.0},
        {"SK_ID_CURR": 2, "SK_ID_BUREAU": 12, "CREDIT_ACTIVE": "Sold", "DAYS_CREDIT": -5},
    )
    months = [{"SK_ID_BUREAU": 10, "MONTHS_BALANCE": -m, "STATUS": s} for m, s in enumerate("C0C0")]
    months += [{"SK_ID_BUREAU": 11, "MONTHS_BALANCE": -9, "STATUS": "C"}]
    found = features.bureau_features(bureau, table(spark, "bureau_balance", *months))
    one, two = only_row(found, 1), only_row(found, 2)
    assert (one["BURO_DAYS_CREDIT_MIN"], one["BURO_DAYS_CREDIT_MEAN"], one["BURO_DAYS_CREDIT_VAR"]) == (-300, -200, 20000)
    assert (one["ACTIVE_AMT_CREDIT_SUM_SUM"], one["CLOSED_AMT_CREDIT_SUM_SUM"], one["BURO_AMT_CREDIT_SUM_SUM"]) == (50, 70, 120)
    assert (one["BURO_MONTHS_BALANCE_MIN_MIN"], one["BURO_MONTHS_BALANCE_SIZE_SUM"], one["BURO_MONTHS_BALANCE_SIZE_MEAN"]) == (-9, 5, 2.5)
    assert one["BURO_CREDIT_ACTIVE_Active_MEAN"] == 0.5
    assert one["BURO_STATUS_C_MEAN_MEAN"] == 0.75  # the mean of the loans' shares, one half and one
    assert two["ACTIVE_DAYS_CREDIT_MIN"] is None and two["BURO_DAYS_CREDIT_VAR"] is None and two["BURO_STATUS_C_MEAN_MEAN"] is None


def test_earlier_applications(spark):
    rows = [
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "NAME_CONTRACT_STATUS": "Approved", "AMT_APPLICATION": 90.0, "AMT_CREDIT": 100.0, "DAYS_LAST_DUE": NO_DATE},
        {"SK_ID_PREV": 2, "SK_ID_CURR": 1, "NAME_CONTRACT_STATUS": "Refused", "AMT_APPLICATION": 10.0, "AMT_CREDIT": 20.0, "DAYS_LAST_DUE": -4},
        {"SK_ID_PREV": 3, "SK_ID_CURR": 1, "NAME_CONTRACT_STATUS": "Canceled", "AMT_CREDIT": 30.0, "CNT_PAYMENT": 6.0},
    ]
    earlier = table(spark, "previous_application", *rows)
    assert [r[0] for r in features.previous_application_clean(earlier).orderBy("SK_ID_PREV").select("DAYS_LAST_DUE").collect()] == [None, -4, None]
    one = only_row(features.previous_application_features(earlier), 1)
    assert (one["PREV_APP_CREDIT_PERC_MAX"], one["PREV_APP_CREDIT_PERC_MEAN"]) == pytest.approx((0.9, 0.7))
    assert (one["APPROVED_AMT_CREDIT_MEAN"], one["REFUSED_AMT_CREDIT_MEAN"], one["PREV_AMT_CREDIT_MEAN"]) == (100, 20, 50)
    assert one["PREV_CNT_PAYMENT_SUM"] == 6 and one["PREV_NAME_CONTRACT_STATUS_Refused_MEAN"] == pytest.approx(1 / 3)


def test_monthly_records(spark):
    months = [
        {"SK_ID_PREV": 5, "SK_ID_CURR": 1, "MONTHS_BALANCE": -m, "SK_DPD": late, "NAME_CONTRACT_STATUS": status}
        for m, late, status in [(1, 0, "Active"), (2, 6, "Active"), (3, None, "Completed"), (3, None, None)]
    ]
    one = only_row(features.pos_cash_features(table(spark, "pos_cash_balance", *months)), 1)
    assert (one["POS_MONTHS_BALANCE_MAX"], one["POS_MONTHS_BALANCE_SIZE"], one["POS_COUNT"]) == (-1, 4, 4)
    assert (one["POS_SK_DPD_MAX"], one["POS_SK_DPD_MEAN"]) == (6, 3)
    assert (one["POS_NAME_CONTRACT_STATUS_Active_MEAN"], one["POS_NAME_CONTRACT_STATUS_nan_MEAN"]) == (0.5, 0.25)
    one = only_row(features.credit_card_features(table(spark, "credit_card_balance", *months)), 1)
    assert (one["CC_SK_DPD_SUM"], one["CC_SK_DPD_VAR"], one["CC_AMT_BALANCE_SUM"], one["CC_COUNT"]) == (6, 18, 0, 4)
    assert one["CC_NAME_CONTRACT_STATUS_Active_SUM"] == 2 and one["CC_NAME_CONTRACT_STATUS_Active_VAR"] == pytest.approx(1 / 3)
    assert "CC_SK_ID_PREV_MAX" not in one


def test_ingest_sets_unreadable_rows_aside_and_resumes(spark, tmp_path):
    def deliver(name, rows):
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))

    def counts():
        return {r.table_name: (r.rows_appended, r.rows_quarantined) for r in monthly_balance_ingest_stream(spark, str(tmp_path)).collect()}

    for name in MONTHLY_TABLES:
        deliver(name, table(spark, name, {"SK_ID_PREV": 1}, {"SK_ID_PREV": 1}))
    name = "pos_cash_balance"
    # Made up for the test: a delivery whose numbers are text, one of which is none.
    as_text = table(spark, name, {"SK_ID_PREV": 2, "SK_DPD": 3}, {"SK_ID_PREV": 3, "SK_DPD": 4})
    deliver(name, as_text.withColumn("SK_DPD", F.when(F.col("SK_DPD") == 3, "3").otherwise("four")))
    assert counts() == {name: (3, 1), "installments_payments": (2, 0), "credit_card_balance": (2, 0)}
    deliver(name, table(spark, name, {"SK_ID_PREV": None}, {"SK_ID_PREV": 1}))
    assert counts()[name] == (4, 2) == counts()[name]
    assert sorted(r.SK_ID_PREV for r in typed_monthly_table(spark, str(tmp_path), name).collect()) == [1, 1, 1, 2]


def test_card_months_move_before_they_are_aggregated(spark, capsys):
    months = [{"SK_ID_PREV": 1, "SK_ID_CURR": 1 + m % 2, "MONTHS_BALANCE": -m, "AMT_BALANCE": float(m)} for m in range(6)]
    found = features.credit_card_features(table(spark, "credit_card_balance", *months))
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "REPARTITION_BY_COL" in plan
    assert (only_row(found, 1)["CC_AMT_BALANCE_SUM"], only_row(found, 2)["CC_AMT_BALANCE_SUM"]) == (6, 9)


def test_blocks_are_prepared_side_by_side(monkeypatch):
    names = ["bureau_features", "previous_application_features", "pos_cash_features", "installment_features", "credit_card_features"]
    together = Barrier(len(names), timeout=20)  # passed only by all at once
    for name in names:
        monkeypatch.setattr(features, name, lambda *tables, name=name: together.wait() >= 0 and name)
    tables = dict.fromkeys(["bureau", "bureau_balance", "previous_application", "pos_cash_balance", "installments_payments", "credit_card_balance"])
    assert features.feature_blocks(tables) == names
