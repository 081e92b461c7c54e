"""Feature streams that stop and go on between files, against the same features computed at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from creditlens.plans import features as fx
from creditlens.session import job_dir, run_id
from creditlens.sources.tables import read_table
from creditlens.streaming import jobs
from oracle import assert_same_rows


@pytest.mark.parametrize(
    ("table", "stream", "batch", "count"),
    [
        ("pos_cash_balance", jobs.pos_cash_features_stream, fx.pos_cash_features, "POS_COUNT"),
        ("credit_card_balance", jobs.credit_card_features_stream, fx.credit_card_features, "CC_COUNT"),
    ],
)
def test_streams_equal_batch_features_after_each_delivery(spark, data_root, table, stream, batch, count):
    rows = read_table(spark, os.path.join(data_root, "odd"), table)
    folder = job_dir(spark, "stream-test", run_id())
    for part in (0, 1):
        rows.where(F.abs(F.xxhash64("SK_ID_PREV", "MONTHS_BALANCE")) % 2 == part).write.mode("append").parquet(f"{folder}/{table}.parquet")
        found, want = stream(spark, folder), batch(read_table(spark, folder, table))
        assert set(found.columns) == set(want.columns)
        assert_same_rows(found.toPandas(), want.select(*found.columns).toPandas(), ["SK_ID_CURR"])
        shares = [F.col(f"`{c}`") for c in found.columns if "NAME_CONTRACT_STATUS" in c and c.endswith("_MEAN")]
        assert found.where(F.abs(sum(shares) - 1) > 1e-9).count() == 0 and found.where(F.col(count) < 1).count() == 0


def test_bureau_months_stream(spark, data_root):
    months = read_table(spark, os.path.join(data_root, "odd"), "bureau_balance").toPandas()
    found = jobs.bureau_balance_stream(spark, os.path.join(data_root, "odd")).toPandas().set_index("SK_ID_BUREAU")
    by_loan = months.dropna(subset=["SK_ID_BUREAU"]).groupby("SK_ID_BUREAU")
    assert found.index.is_unique and set(found.index) == set(by_loan.groups)
    assert found.MONTHS_BALANCE_MIN.to_dict() == by_loan.MONTHS_BALANCE.min().to_dict()
    assert found.MONTHS_BALANCE_SIZE.to_dict() == by_loan.size().to_dict()
    closed = by_loan.STATUS.apply(lambda s: (s == "C").mean())
    assert (found.STATUS_C_MEAN - closed).abs().max() < 1e-12
