"""Refreshing the client feature table after a delivery, on small tables made up for the test."""

from __future__ import annotations

from creditlens.plans import features, upsert
from creditlens.session import job_dir, run_id
from creditlens.sources import store
from creditlens.sources.tables import CREDIT_TABLES, declared_schema


def test_affected_clients_are_stored_and_refreshed(spark, monkeypatch):
    earlier = {
        "application": [{"SK_ID_CURR": i, "TARGET": i % 2} for i in range(5)],
        "bureau": [{"SK_ID_CURR": i, "SK_ID_BUREAU": 10 + i, "CREDIT_ACTIVE": "Active"} for i in range(4)] + [{"SK_ID_BUREAU": 19, "CREDIT_ACTIVE": "Active"}],
        "bureau_balance": [{"SK_ID_BUREAU": 10 + i, "MONTHS_BALANCE": -1, "STATUS": "C"} for i in range(4)],
        "pos_cash_balance": [{"SK_ID_PREV": 1, "SK_ID_CURR": 0, "SK_DPD": 4, "NAME_CONTRACT_STATUS": "Active"}],
    }
    new = {
        "application": [{"SK_ID_CURR": 7}],
        # Of client 1, of a loan without a client, and of loans that nobody knows.
        "bureau_balance": [{"SK_ID_BUREAU": b, "MONTHS_BALANCE": -2, "STATUS": "C"} for b in (11, 11, 19, 99, None)],
        "pos_cash_balance": [{"SK_ID_PREV": 1, "SK_ID_CURR": c, "SK_DPD": 8, "NAME_CONTRACT_STATUS": "Active"} for c in (0, 0, None, 50)],
    }
    before = {n: spark.createDataFrame(earlier.get(n, []), declared_schema(n)) for n in CREDIT_TABLES}
    arrived = {n: spark.createDataFrame(rows, declared_schema(n)) for n, rows in new.items()}
    history = {n: df.union(arrived[n]) if n in arrived else df for n, df in before.items()}

    stored = []
    restrict = upsert.restrict
    monkeypatch.setattr(upsert, "restrict", lambda tables, clients: stored.append(clients.inputFiles()) or restrict(tables, clients))
    root = job_dir(spark, "refresh-test", run_id())
    store.publish(features.client_feature_matrix(before), f"{root}/features")
    for _ in range(2):  # the second time, the delivery is known
        refreshed = upsert.refresh_client_features(spark, f"{root}/features", f"{root}/log", history, arrived, "second")
        assert len(stored) == 1 and stored[0]  # read from files, whose size tells Spark whether to broadcast them
        full = features.client_feature_matrix(history).select(refreshed.columns)
        assert sorted(map(str, refreshed.collect())) == sorted(map(str, full.collect()))
