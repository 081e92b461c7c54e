"""Instalment features against their DuckDB statements, on clean and odd tables."""

from __future__ import annotations

import os

import pytest

from creditlens.plans import feature_jobs, reference_sql
from oracle import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_installment_features_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = feature_jobs.installment_features(spark, data_dir).toPandas()
    want = duckdb_frame(reference_sql.all_sql()["installment_features"], data_dir, ["installments_payments"])
    assert got["SK_ID_CURR"].is_unique
    assert_same_rows(got, want, key=["SK_ID_CURR"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_installment_row_features_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = feature_jobs.installment_row_features(spark, data_dir).toPandas()
    want = duckdb_frame(reference_sql.all_sql()["installment_row_features"], data_dir, ["installments_payments"])
    assert_same_rows(got, want, key=None)


def test_infinite_ratio_and_empty_sums(spark):
    from creditlens.plans import features as fx

    # Made-up payment rows: a zero instalment paid (ratio +inf), a 0/0 row,
    # a row without a payment day and a client whose payments are all missing.
    rows = [
        (1, 10, 1.0, 1, -30, -25, 0.0, 50.0),
        (1, 10, 1.0, 2, -20, -20, 100.0, 100.0),
        (1, 10, 2.0, 3, -10, None, 0.0, 0.0),
        (2, 20, 1.0, 1, -30, -40, 100.0, None),
    ]
    schema = (
        "SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER long, "
        "DAYS_INSTALMENT long, DAYS_ENTRY_PAYMENT long, AMT_INSTALMENT double, AMT_PAYMENT double"
    )
    out = {r["SK_ID_CURR"]: r for r in fx.installment_features(spark.createDataFrame(rows, schema)).collect()}
    one, two = out[10], out[20]
    assert one["INSTAL_PAYMENT_PERC_MAX"] == float("inf")
    assert one["INSTAL_PAYMENT_PERC_SUM"] == float("inf")
    assert one["INSTAL_PAYMENT_PERC_VAR"] is None
    assert one["INSTAL_DPD_MAX"] == 5.0 and one["INSTAL_DPD_SUM"] == 5.0
    assert one["INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE"] == 2
    assert one["INSTAL_COUNT"] == 3
    assert two["INSTAL_AMT_PAYMENT_SUM"] == 0.0
    assert two["INSTAL_AMT_PAYMENT_MEAN"] is None
    assert two["INSTAL_DBD_MAX"] == 10.0
