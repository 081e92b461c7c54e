"""Table profiles: shape, column kinds, missing values and model-input checks.

Each profile handles all columns of a table in one aggregate over one scan and
returns a long table (one row per column), so the job count does not grow with
the number of columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from creditlens.functions.columns import col, is_missing, is_numeric, is_string


def column_kinds(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): stored position from 1 and 'categorical' or 'numeric'."""
    rows = []
    for name, df in tables.items():
        for i, f in enumerate(df.schema.fields):
            rows.append((name, f.name, i + 1, "categorical" if is_string(f) else "numeric"))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, kind string")


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: all rows (repeats included) and stored column count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("bigint").alias("columns")
        )
        for name, df in tables.items()
    ]
    return _union_all(parts)


def missing_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Long table of (table_name, column_name, missing, rows): NULL or NaN per column.

    One aggregate computes every column's count; a stack turns the single wide
    row into one row per column.
    """
    fields = df.schema.fields
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(col(f.name), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    pairs = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing"), F.lit(i).alias("position"))
        for i, f in enumerate(fields)
    ])
    return wide.select(
        F.lit(table_name).alias("table_name"), F.col("__rows").alias("rows"), F.explode(pairs).alias("p")
    ).select("table_name", "p.column_name", "p.missing", "rows", "p.position")


def missing_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing count and percentage per column, worst first, complete columns left out.

    Ranks use the unrounded percentage (ties by column name); the percentage is
    rounded half to even to one decimal afterwards, so a kept column can show 0.0.
    """
    counts = _union_all([missing_counts(df, name) for name, df in tables.items()])
    pct = F.col("missing") * F.lit(100.0) / F.col("rows")
    by_table = Window.partitionBy("table_name").orderBy(pct.desc(), F.col("column_name").asc())
    # One row per column of a table: the window holds at most the table's width.
    return (
        counts.where(F.col("missing") > 0)
        .select(
            "table_name", "column_name", "missing",
            F.bround(pct, 1).alias("percent"),
            F.row_number().over(by_table).alias("rank"),
        )
    )


def missing_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: number of columns and number with at least one missing value."""
    counts = _union_all([missing_counts(df, name) for name, df in tables.items()])
    return counts.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("columns"),
        F.count_if(F.col("missing") > 0).alias("columns_with_missing"),
    )


def model_input_check(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Per feature: NULL-or-NaN and infinite counts; columns with neither are left out."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(feature_cols):
        x = col(c)
        aggs.append(F.count_if(is_missing(x, types[c])).alias(f"n{i}"))
        if isinstance(types[c], (T.FloatType, T.DoubleType)):
            aggs.append(F.count_if(F.abs(x) == F.lit(float("inf"))).alias(f"i{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"i{i}"))
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_or_nan"), F.col(f"i{i}").alias("infinite"))
        for i, c in enumerate(feature_cols)
    ])
    return (
        wide.select(F.col("__rows").alias("rows"), F.explode(pairs).alias("p"))
        .select("p.column_name", "p.null_or_nan", "p.infinite", "rows")
        .where((F.col("null_or_nan") > 0) | (F.col("infinite") > 0))
        .select(
            "column_name", "null_or_nan", "infinite",
            (F.col("null_or_nan") + F.col("infinite") >= F.col("rows")).alias("all_missing"),
        )
    )


def numeric_feature_columns(df: DataFrame, exclude: Sequence[str] = ("SK_ID_CURR", "TARGET")) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f) and f.name not in skip]


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, rows, nulls, total, characters`` of each column, to compare two copies of a table.

    ``total`` adds up a numeric column's finite values, ``characters`` counts the
    code points of a text column; for other columns they are null.
    """
    out = []
    for name, df in tables.items():
        found = []
        for f in df.schema.fields:
            c = col(f.name)
            value = c.cast("double")
            total = F.sum(F.when(F.isnan(value) | (F.abs(value) == float("inf")), 0.0).otherwise(value)) if is_numeric(f) else None
            characters = F.sum(F.length(c)) if is_string(f) else None
            found.append(
                F.struct(
                    F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.count("*").alias("rows"), F.count_if(c.isNull()).alias("nulls"),
                    (F.lit(None).cast("double") if total is None else F.coalesce(total, F.lit(0.0))).alias("total"),
                    (F.lit(None).cast("long") if characters is None else F.coalesce(characters, F.lit(0))).cast("long").alias("characters"),
                )
            )
        out.append(df.agg(F.array(*found).alias("columns")).select(F.inline("columns")))
    return reduce(DataFrame.union, out)
