"""An exactly-once, append-only changelog sink for ``foreachBatch``.

Each micro-batch is written to ``{root}/batch_id={n}/attempt={uuid}`` with a
``batch_id`` column. A batch that already has a committed attempt (its
``_SUCCESS`` file exists) is skipped, so when a query restarts and replays a
batch its rows are neither lost nor written twice. The current state of a
keyed table is the row of each key from its newest batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.sources import store

BATCH = "batch_id"


class ChangelogSink:
    """Callable for ``writeStream.foreachBatch``: writes each batch once."""

    def __init__(self, root: str, prepare=None):
        self.root = root.rstrip("/")
        self.prepare = prepare

    def batch_dir(self, batch_id: int) -> str:
        return f"{self.root}/{BATCH}={batch_id:020d}"

    def already_written(self, spark: SparkSession, batch_id: int) -> bool:
        folder = self.batch_dir(batch_id)
        return any(store.committed(spark, f"{folder}/{a}") for a in store.list_dirs(spark, folder))

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if self.already_written(spark, batch_id):
            return
        out = self.prepare(df) if self.prepare else df
        out.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.parquet(
            f"{self.batch_dir(batch_id)}/attempt={uuid.uuid4().hex}"
        )


def committed_paths(spark: SparkSession, root: str) -> list[str]:
    paths = []
    for b in store.list_dirs(spark, root):
        if not b.startswith(f"{BATCH}="):
            continue
        for a in store.list_dirs(spark, f"{root}/{b}"):
            if store.committed(spark, f"{root}/{b}/{a}"):
                paths.append(f"{root}/{b}/{a}")
                break
    return paths


def read_all(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """Every committed row of the changelog (None when nothing was written yet)."""
    paths = committed_paths(spark, root)
    if not paths:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("mergeSchema", "true").parquet(*paths)


def latest(spark: SparkSession, root: str, keys: list[str]) -> DataFrame | None:
    """The newest row of each key: an upsert view over the changelog."""
    rows = read_all(spark, root)
    if rows is None:
        return None
    values = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__row"))
    return newest.select(*keys, *[F.col("__row").getField(c).alias(c) for c in values if c != BATCH])
