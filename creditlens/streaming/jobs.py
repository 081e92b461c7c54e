"""Structured Streaming jobs that keep per-key features current as rows arrive.

Each job reads a table's files as a stream (declared schema, files in any
order), keeps running aggregates in Spark's state store and, per micro-batch,
appends the keys that changed to an exactly-once changelog
(:mod:`creditlens.streaming.changelog`). The current table is the newest row of
each key. Progress lives in a checkpoint under the session's shared folder, so
a stopped job resumes where it left off; a batch replayed after a failure is
not written twice.

Statistics that streaming aggregation cannot compute incrementally are kept
in an equivalent form: distinct counts as sets (``size(collect_set)``), and
category shares as running counts per (key, column, value), turned into share or
indicator columns for every value seen so far when the table is read. Counts and
statistics are groups of one aggregate with one checkpoint, so they always cover the
same files, wherever a job stops.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.aggregates import stat_columns
from creditlens.functions.columns import clean_nan, col, numeric_columns, string_columns
from creditlens.operators.encode import NAN_LEVEL
from creditlens.plans import features as fx
from creditlens.session import job_dir
from creditlens.sources.ingest import REASON, read_raw, validate
from creditlens.sources.tables import MONTHLY_KEY, MONTHLY_TABLES, declared_schema
from creditlens.streaming import changelog

KEY = "SK_ID_CURR"
FILES_PER_BATCH = 200  # of an ingest


def _root(spark: SparkSession, job: str, data_dir: str) -> str:
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, "streams", job, digest)


def file_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of ``table`` in ``source_dir`` (``{table}.parquet`` file or folder)."""
    reader = spark.readStream.schema(declared_schema(table)).option("basePath", source_dir.rstrip("/"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}.parquet*")


def run_to_changelog(df: DataFrame, sink_root: str, checkpoint: str, mode: str = "update", prepare=None) -> None:
    """Process everything available now, then stop; restartable from ``checkpoint``."""
    query = (
        df.writeStream.outputMode(mode)
        .foreachBatch(changelog.ChangelogSink(sink_root, prepare))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_stats(source: DataFrame, key: str, columns: Sequence[str], stats: Sequence[Column], count: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Take in what has arrived; return each key's ``stats`` and number of rows, and its rows by value of ``columns``.

    The second table is ``key, column_name, value, count``; NULL is the 'nan' level.
    Each row belongs to one group for its key as a whole, with no column name, and to
    one for each of its values.
    """
    pairs = [(F.lit(None), F.lit(None))] + [(F.lit(c), F.coalesce(col(c).cast("string"), F.lit(NAN_LEVEL))) for c in columns]
    groups = F.array(*[F.struct(c.cast("string").alias("column_name"), v.cast("string").alias("value")) for c, v in pairs])
    rows = source.where(col(key).isNotNull()).withColumn("__group", F.explode(groups))
    whole = F.col("__group.column_name").isNull()
    measures = [F.when(whole, col(c)).alias(c) for c in source.columns if c != key and c not in columns]
    grouped = rows.select(key, "__group.*", *measures).groupBy(key, "column_name", "value")
    run_to_changelog(grouped.agg(*stats, F.count(F.lit(1)).alias(count)), f"{root}/current", f"{root}/checkpoint_current")
    newest = changelog.latest(source.sparkSession, f"{root}/current", [key, "column_name", "value"])
    by_value = newest.where("column_name IS NOT NULL").select(key, "column_name", "value", F.col(count).alias("count"))
    return newest.where("column_name IS NULL").drop("column_name", "value"), by_value


def _levels(counts: DataFrame, columns: Sequence[str]) -> list[tuple[str, str]]:
    """Observed (column, value) pairs and each column's 'nan', sorted as the batch encoder sorts them ('nan' last)."""
    pairs = {(r[0], r[1]) for r in counts.select("column_name", "value").distinct().collect()}
    pairs |= {(c, NAN_LEVEL) for c in columns}
    return sorted(pairs, key=lambda cv: (cv[0], cv[1] == NAN_LEVEL, cv[1]))


def _level_columns(counts: DataFrame, key: str, levels, column_order: Sequence[str]) -> DataFrame:
    """Per key, one count column per observed level (0 when the key never had it)."""
    order = {c: i for i, c in enumerate(column_order)}
    ordered = sorted(levels, key=lambda cv: (order.get(cv[0], len(order)), cv[1] == NAN_LEVEL, cv[1]))
    aggs = [
        F.coalesce(F.sum(F.when((F.col("column_name") == c) & (F.col("value") == v), F.col("count"))), F.lit(0)).alias(
            f"{c}_{v}"
        )
        for c, v in ordered
    ]
    return counts.groupBy(key).agg(*aggs), [f"{c}_{v}" for c, v in ordered]


def _shares(numeric: DataFrame, counts: DataFrame, key: str, n_col: str, prefix: str, strings: Sequence[str]) -> DataFrame:
    levels = _levels(counts, strings)
    wide, names = _level_columns(counts, key, levels, strings)
    joined = numeric.join(wide, key, "left")
    n = F.col(n_col)
    return joined.select(
        *[col(c) for c in numeric.columns],
        *[(F.coalesce(col(name), F.lit(0)) / n).alias(f"{prefix}{name}_MEAN") for name in names],
    )


# -------------------------------------------------------------- instalments


def installment_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-client instalment features kept current from a stream of payment rows."""
    root = _root(spark, "installment_features", data_dir)
    rows = fx.installment_row_features(file_stream(spark, data_dir, "installments_payments"))
    spec = {c: [f for f in fns if f != "nunique"] for c, fns in fx.INSTALLMENT_SPEC.items()}
    spec = {c: fns for c, fns in spec.items() if fns}
    agg = rows.where(col(KEY).isNotNull()).groupBy(KEY).agg(
        F.size(F.collect_set("NUM_INSTALMENT_VERSION")).cast("bigint").alias("INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE"),
        *stat_columns(rows, spec, "INSTAL_", as_double=True),
        F.count(F.lit(1)).alias("INSTAL_COUNT"),
    )
    run_to_changelog(agg, f"{root}/features", f"{root}/checkpoint")
    return changelog.latest(spark, f"{root}/features", [KEY])


# ---------------------------------------------------------------- POS / cash


def pos_cash_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-client POS/cash features kept current from a stream of monthly records."""
    root = _root(spark, "pos_cash_features", data_dir)
    src = clean_nan(file_stream(spark, data_dir, "pos_cash_balance"))
    strings = string_columns(src)
    stats = stat_columns(src, fx.POS_CASH_SPEC, "POS_", as_double=True)
    table, counts = current_stats(src, KEY, strings, stats, "POS_COUNT", root)
    out = _shares(table, counts, KEY, "POS_COUNT", "POS_", strings)
    share_cols = [c for c in out.columns if c not in table.columns]
    return out.select(KEY, *[c for c in table.columns if c not in (KEY, "POS_COUNT")], *share_cols, "POS_COUNT")


# ------------------------------------------------------------- credit cards


def _indicator_stats(n: Column, c: Column, name: str) -> list[Column]:
    """min, max, mean, sum and sample variance of a 0/1 indicator with c ones among n rows."""
    return [
        F.when(c == n, 1.0).otherwise(0.0).alias(f"CC_{name}_MIN"),
        F.when(c > 0, 1.0).otherwise(0.0).alias(f"CC_{name}_MAX"),
        (c / n).alias(f"CC_{name}_MEAN"),
        c.cast("double").alias(f"CC_{name}_SUM"),
        F.when(n > 1, (c - c * c / n) / (n - 1)).alias(f"CC_{name}_VAR"),
    ]


def credit_card_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-client card features kept current from a stream of monthly card records."""
    root = _root(spark, "credit_card_features", data_dir)
    src = clean_nan(file_stream(spark, data_dir, "credit_card_balance"))
    strings = string_columns(src)
    measures = numeric_columns(src, [KEY, "SK_ID_PREV"])
    spec = {c: fx.CARD_FUNCTIONS for c in measures}
    table, counts = current_stats(src, KEY, strings, stat_columns(src, spec, "CC_", as_double=True), "CC_COUNT", root)
    levels = _levels(counts, strings)
    wide, names = _level_columns(counts, KEY, levels, strings)
    joined = table.join(wide, KEY, "left")
    n = F.col("CC_COUNT")
    indicator = []
    for name in names:
        indicator.extend(_indicator_stats(n, F.coalesce(col(name), F.lit(0)), name))
    return joined.select(KEY, *[col(c) for c in table.columns if c not in (KEY, "CC_COUNT")], *indicator, "CC_COUNT")


# ------------------------------------------------------------ bureau months


def bureau_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per external loan: month range, month count and STATUS shares, kept current from a stream."""
    loan = "SK_ID_BUREAU"
    root = _root(spark, "bureau_balance", data_dir)
    src = file_stream(spark, data_dir, "bureau_balance")
    stats = stat_columns(src, {"MONTHS_BALANCE": ["min", "max"]})
    table, counts = current_stats(src, loan, ["STATUS"], stats, "MONTHS_BALANCE_SIZE", root)
    return _shares(table, counts, loan, "MONTHS_BALANCE_SIZE", "", ["STATUS"])


# ------------------------------------------------------------------ ingest


def arriving_files(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Stream the paths of the files of ``table``, not their contents."""
    files = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    return files.option("maxFilesPerTrigger", FILES_PER_BATCH).load(f"{source_dir.rstrip('/')}/{table}.parquet*").select("path")


def checked_files(files: DataFrame, table: str) -> DataFrame:
    """The validated rows of the files at ``path``, each read with the types it was delivered with."""
    spark, schema = files.sparkSession, declared_schema(table)
    alike: dict[str, list[str]] = {}
    for (path,) in files.collect():  # FILES_PER_BATCH at most
        alike.setdefault(read_raw(spark, path).schema.json(), []).append(path)
    out = validate(spark.createDataFrame([], schema), schema)
    for paths in alike.values():
        out = out.unionByName(validate(read_raw(spark, paths), schema, [MONTHLY_KEY]))
    return out


def monthly_balance_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append arriving monthly files to typed tables, quarantining unreadable rows.

    A file may hold a column in another type than declared; what cannot be cast
    is quarantined. Each batch is written once, good and quarantined rows together, so the
    typed table (reason NULL) and the quarantine (reason set) always agree.
    Returns rows appended and quarantined per table over everything delivered.
    """
    root = _root(spark, "monthly_ingest", data_dir)
    out = []
    for table in MONTHLY_TABLES:
        read = partial(checked_files, table=table)
        run_to_changelog(arriving_files(spark, data_dir, table), f"{root}/{table}", f"{root}/checkpoint_{table}", "append", read)
        rows = changelog.read_all(spark, f"{root}/{table}")
        if rows is None:
            out.append((table, 0, 0))
            continue
        r = rows.agg(
            F.count_if(F.col(REASON).isNull()).alias("a"), F.count_if(F.col(REASON).isNotNull()).alias("q")
        ).first()
        out.append((table, int(r["a"]), int(r["q"])))
    return spark.createDataFrame(out, "table_name string, rows_appended bigint, rows_quarantined bigint")


def typed_monthly_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame | None:
    """The typed rows ingested so far for one monthly table."""
    rows = changelog.read_all(spark, f"{_root(spark, 'monthly_ingest', data_dir)}/{table}")
    if rows is None:
        return None
    return rows.where(F.col(REASON).isNull()).select(*[f.name for f in declared_schema(table).fields])
