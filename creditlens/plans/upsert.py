"""Refresh the client feature table after a new delivery, recomputing only affected clients.

A client is affected when a delivered row names it (bureau months through their
bureau loan). Affected clients are recomputed over their whole history -
every history table is semi-joined to the affected ids first, so only their
rows are read into the aggregates - and replace their old rows; new clients
are inserted; everyone else is carried over. Vocabularies come from the whole
history, so the recomputed rows encode exactly like a full rebuild; when the
delivery brings a level never seen before (a new column), the table is rebuilt
in full instead.

Each applied delivery is recorded after its table version is published, so a
rerun of the same delivery changes nothing, and a crash between the two steps
only repeats an identical merge.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from creditlens.functions.columns import col
from creditlens.plans import features as fx
from creditlens.session import job_dir
from creditlens.sources import store

KEY = "SK_ID_CURR"


def affected_clients(delivered: dict[str, DataFrame], bureau: DataFrame) -> DataFrame:
    """Distinct clients named by any delivered row."""
    ids = []
    for name, rows in delivered.items():
        if name == "bureau_balance":
            loans = bureau.select("SK_ID_BUREAU", KEY)
            ids.append(rows.select("SK_ID_BUREAU").join(loans, "SK_ID_BUREAU").select(KEY))
        elif KEY in rows.columns:
            ids.append(rows.select(KEY))
    out = ids[0]
    for part in ids[1:]:
        out = out.unionByName(part)
    return out.where(col(KEY).isNotNull()).distinct()


def restrict(history: dict[str, DataFrame], clients: DataFrame) -> dict[str, DataFrame]:
    """Every table cut down to the rows of ``clients`` (bureau months via their loans)."""
    out = {}
    for name, df in history.items():
        if name == "bureau_balance":
            continue
        out[name] = df.join(clients, KEY, "left_semi")
    loans = out["bureau"].select("SK_ID_BUREAU")
    out["bureau_balance"] = history["bureau_balance"].join(loans, "SK_ID_BUREAU", "left_semi")
    return out


def _log_path(log_root: str, delivery_id: str) -> str:
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", delivery_id)
    return f"{log_root.rstrip('/')}/delivery={safe}"


def applied(spark: SparkSession, log_root: str, delivery_id: str) -> bool:
    return store.current_version(spark, _log_path(log_root, delivery_id)) is not None


def refresh_client_features(
    spark: SparkSession,
    table_root: str,
    log_root: str,
    history: dict[str, DataFrame],
    delivered: dict[str, DataFrame],
    delivery_id: str,
) -> DataFrame:
    """Merge a delivery into the feature table at ``table_root``; return the current table.

    ``history`` holds every table including the delivered rows; ``delivered``
    holds only the new rows of the tables that received any.
    """
    if applied(spark, log_root, delivery_id):
        return store.read_current(spark, table_root)
    existing = store.read_current(spark, table_root)
    vocabularies = fx.fit_vocabularies(history)
    full = fx.client_feature_matrix(history, vocabularies)
    if set(full.columns) != set(existing.columns):
        merged = full
    else:
        # Stored first: only then does Spark know how few ids there are, and broadcasts them instead of moving every history.
        found = store.publish(affected_clients(delivered, history["bureau"]), job_dir(spark, "affected_clients"))
        clients = spark.read.parquet(found)
        recomputed = fx.client_feature_matrix(restrict(history, clients), vocabularies)
        kept = existing.join(clients, KEY, "left_anti")
        merged = kept.unionByName(recomputed.select(*[col(c) for c in existing.columns]))
    version = store.publish(merged, table_root)
    record = spark.createDataFrame([(delivery_id, version)], "delivery_id string, table_version string")
    store.publish(record.coalesce(1), _log_path(log_root, delivery_id))
    return spark.read.parquet(version)

