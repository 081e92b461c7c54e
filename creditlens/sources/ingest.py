"""Load one delivery of the credit files with declared schemas.

Every field is read as delivered and converted with ``try_cast`` to its
declared type - no schema inference. A row is quarantined, with the reason,
when a non-empty field cannot be converted or a required key is missing;
everything else (repeats, NaN, nulls, sentinels, zero amounts) is written as
read. All tables of a delivery, their quarantine and a manifest of counts are
written as one version; the manifest is written last, so a delivery is visible
only when complete, and a rerun publishes a new complete version.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.columns import NUMERIC_TYPES, col
from creditlens.sources import store
from creditlens.sources.delimited import UNPARSED, read_text_fields
from creditlens.sources.tables import REQUIRED_KEYS, declared_schema

REASON = "quarantine_reason"


def read_raw(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read source files as delivered: CSV fields as text, other formats as stored."""
    if fmt == "csv":
        return read_text_fields(spark, path)
    return spark.read.format(fmt).load(path)


def validate(raw: DataFrame, schema: T.StructType, required=()) -> DataFrame:
    """Typed columns plus ``quarantine_reason`` (NULL for a good row).

    A field is unreadable if it cannot be converted, or not without changing its value.
    """
    present = {f.name: f.dataType for f in raw.schema.fields}
    typed, problems = [], []
    for f in schema.fields:
        if f.name in present:
            src = col(f.name)
            value = src.try_cast(f.dataType)
            unreadable = src.isNotNull() & value.isNull()
            if isinstance(present[f.name], NUMERIC_TYPES) and present[f.name] != f.dataType:
                unreadable |= value.cast(present[f.name]) != src
            problems.append(F.when(unreadable, F.lit(f"unreadable {f.name}")))
        else:
            value = F.lit(None).cast(f.dataType)
            problems.append(F.lit(f"missing column {f.name}"))
        typed.append(value.alias(f.name))
    for key in required:
        problems.append(F.when(col(key).try_cast(schema[key].dataType).isNull(), F.lit(f"missing key {key}")))
    reason = F.concat_ws("; ", *problems)
    raw_text = F.to_json(F.struct(*[col(c).cast("string").alias(c) for c in raw.columns if c != UNPARSED]))
    if UNPARSED in present:
        broken = col(UNPARSED).isNotNull()
        reason, raw_text = F.when(broken, F.lit("wrong number of fields")).otherwise(reason), F.coalesce(col(UNPARSED), raw_text)
    return raw.select(
        *typed,
        F.when(reason != "", reason).alias(REASON),
        raw_text.alias("raw_record"),
    )


def split_valid(checked: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    good = checked.where(F.col(REASON).isNull()).select(*[col(f.name) for f in schema.fields])
    bad = checked.where(F.col(REASON).isNotNull()).select("raw_record", REASON)
    return good, bad


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows, in one aggregate (NaN and NULL compare equal when grouping)."""
    return df.groupBy(*[col(c) for c in df.columns]).count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("repeated_rows")
    )


def load_delivery(spark: SparkSession, sources: Mapping[str, str], out_root: str, fmt: str = "parquet") -> DataFrame:
    """Validate and write every table of a delivery; return the manifest of counts.

    ``sources`` maps a table name to its file or folder. Output layout, one
    version per run: ``tables/<name>``, ``quarantine/<name>``, ``manifest``.
    """
    version = store.new_version(out_root)
    counts = []
    for name, path in sources.items():
        schema = declared_schema(name)
        raw = read_raw(spark, path, fmt)
        checked = validate(raw, schema, REQUIRED_KEYS.get(name, ()))
        good, bad = split_valid(checked, schema)
        good.write.parquet(f"{version}/tables/{name}")
        bad.write.parquet(f"{version}/quarantine/{name}")
        written = spark.read.parquet(f"{version}/tables/{name}")
        quarantined = spark.read.parquet(f"{version}/quarantine/{name}")
        n_written = written.count()
        n_bad = quarantined.count()
        counts.append((name, n_written + n_bad, n_written, n_bad, int(repeated_rows(written).first()[0])))
    manifest = spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint, repeated_rows bigint"
    )
    manifest.coalesce(1).write.parquet(f"{version}/manifest")
    return spark.read.parquet(f"{version}/manifest")


def read_delivery_table(spark: SparkSession, out_root: str, name: str, part: str = "tables") -> DataFrame:
    """A typed table of the newest complete delivery, or with ``part="quarantine"`` the rows kept out of it."""
    version = store.current_version(spark, out_root, marker=f"manifest/{store.SUCCESS}")
    if version is None:
        raise FileNotFoundError(f"no complete delivery under {out_root}")
    return spark.read.parquet(f"{version}/{part}/{name}")
