"""One spelling for values that differ only in case or outer white space."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import col, string_columns
from creditlens.operators.categories import long_strings

OUTER_SPACE = r"(?U)^\s+|\s+\z"


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, OUTER_SPACE, "")


def spellings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, value, spelling, rows`` for each distinct value of each text column.

    Values of a column that are equal in lower case and without outer white space get
    the most frequent trimmed value among them, the first by code points if several are.
    """
    columns = ["table_name", "column_name"]
    texts = [long_strings(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items() if string_columns(df)]
    counts = reduce(DataFrame.union, texts).groupBy(*columns, "value").agg(F.count("*").alias("rows"))
    counts = counts.withColumn("trimmed", _trimmed(F.col("value"))).withColumn("same", F.lower("trimmed"))
    variants = counts.groupBy(*columns, "same", "trimmed").agg(F.sum("rows").alias("n"))
    chosen = variants.groupBy(*columns, "same").agg(F.min_by("trimmed", F.struct(-F.col("n"), "trimmed")).alias("spelling"))
    return counts.join(chosen, [*columns, "same"]).select(*columns, "value", "spelling", "rows")


def respelled(df: DataFrame, name: str, found: DataFrame) -> DataFrame:
    """Table ``name`` with the spellings of ``found``; rows, columns and nulls stay as they are."""
    changes = found.where((F.col("table_name") == name) & (F.col("value") != F.col("spelling")))
    order = df.columns
    for (column,) in changes.select("column_name").distinct().collect():  # at most one row for each column
        new = changes.where(F.col("column_name") == column).select(F.col("value").alias("__value"), F.col("spelling").alias("__spelling"))
        df = df.join(new, col(column) == F.col("__value"), "left").withColumn(column, F.coalesce("__spelling", col(column))).select(*map(col, order))
    return df
