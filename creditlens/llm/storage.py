"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditlens.session import job_dir, run_id


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` under the shared working folder and read it back.

    Cuts the lineage: lost executors cost only a read, not the steps before.
    """
    spark = df.sparkSession
    path = job_dir(spark, "llm", name, run_id())
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
