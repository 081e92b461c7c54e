"""Session helpers: the shared working folder and run identifiers.

Jobs that write (typed tables, the feature table, model artefacts, stream
checkpoints) place their output under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so it
survives the loss of any one of them. Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return None


def shared_dir(spark: SparkSession) -> str:
    """Return the shared working folder of this session.

    Reads ``spark.checkpoint.dir``. A local-mode session without it gets a
    fresh temporary folder (set as its checkpoint folder too); a cluster
    session without it is an error, since a machine-local folder would not be
    visible to the executors.
    """
    found = _configured_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master or ""
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (HDFS, S3, ...) before running creditlens jobs"
        )
    folder = tempfile.mkdtemp(prefix="creditlens-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return _configured_dir(spark) or folder


def run_id() -> str:
    """A sortable, unique identifier for one run of a job."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


def job_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's output below the shared working folder."""
    return "/".join([shared_dir(spark), "creditlens", *parts])
