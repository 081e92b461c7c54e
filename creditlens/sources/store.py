"""Versioned datasets: atomic "overwrite on rerun" without deleting anything.

A dataset is a folder of versions ``{root}/v={run_id}``. Writing publishes a
new version; Spark's output committer writes ``_SUCCESS`` only when the whole
job has committed, so a version without it (a crashed or running write) is never
read. Reading takes the newest committed version. A rerun therefore replaces
the visible output in one step, and a failed rerun leaves the previous output
in place. Old versions stay until the platform's retention removes them.

Listing goes through Hadoop's FileSystem API, so the same code works on HDFS,
S3 and local disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.session import run_id

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{SUCCESS}")


def publish(df: DataFrame, root: str, fmt: str = "parquet", options: dict | None = None, partition_by=None) -> str:
    """Write ``df`` as a new version of the dataset at ``root``; return its path."""
    path = f"{root.rstrip('/')}/v={run_id()}"
    writer = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.mode("errorifexists").save(path)
    return path


def new_version(root: str) -> str:
    """Path for a new version of a dataset made of several parts."""
    return f"{root.rstrip('/')}/v={run_id()}"


def current_version(spark: SparkSession, root: str, marker: str = SUCCESS) -> str | None:
    """Path of the newest committed version, or None.

    ``marker`` is the file whose presence marks a complete version; a version
    made of several datasets names the one written last (e.g. ``manifest/_SUCCESS``).
    """
    for name in reversed(list_dirs(spark, root)):
        path = f"{root.rstrip('/')}/{name}"
        if name.startswith("v=") and exists(spark, f"{path}/{marker}"):
            return path
    return None


def read_current(spark: SparkSession, root: str, fmt: str = "parquet", schema=None, options: dict | None = None) -> DataFrame:
    """Read the newest committed version of the dataset at ``root``."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
