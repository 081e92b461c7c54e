"""Loading a delivery of the seven credit files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators.profile import column_totals
from creditlens.operators.spellings import respelled, spellings
from creditlens.session import job_dir, run_id
from creditlens.sources import store
from creditlens.sources.ingest import load_delivery, read_delivery_table
from creditlens.sources.tables import CREDIT_TABLES, read_tables, table_path


def load_credit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the seven files of ``data_dir`` against their declared schemas and write typed tables.

    Returns one row per table: rows read, written and quarantined, and
    repeated rows among those written.
    """
    sources = {name: table_path(data_dir, name) for name in CREDIT_TABLES}
    return load_delivery(spark, sources, job_dir(spark, "typed_tables"), fmt="parquet")


def load_delimited_tables(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Load the seven tables from delimited text, ``{delivery_dir}/{table}.csv``, into typed tables.

    Returns totals of each loaded column, by which a delivery can be compared
    with its source. Lines that cannot be read are kept aside with the reason.
    """
    root = job_dir(spark, "delimited_tables", run_id())
    load_delivery(spark, {name: f"{delivery_dir.rstrip('/')}/{name}.csv" for name in CREDIT_TABLES}, root, fmt="csv")
    return column_totals({name: read_delivery_table(spark, root, name) for name in CREDIT_TABLES})


def merge_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven tables with one spelling for values that differ only in case or outer spaces.

    Otherwise encoding would split such a category into several features. Returns the
    spelling of every value. The tables lie beside that list, as ``{table}.parquet``.
    """
    tables = read_tables(spark, data_dir)
    version = store.new_version(job_dir(spark, "respelled_tables"))
    spellings(tables).write.parquet(f"{version}/spellings")
    found = spark.read.parquet(f"{version}/spellings")
    for name, df in tables.items():
        respelled(df, name, found).write.parquet(table_path(version, name))
    return found
