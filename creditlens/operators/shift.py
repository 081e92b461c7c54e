"""How far two groups of rows differ in each column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import col, is_numeric, is_string, nan_to_null
from creditlens.operators.running import RANGE_ROWS, running_totals
from creditlens.session import shared_dir

DIGITS = 9  # values are compared rounded to so many significant digits
SMALLEST = 1e-6  # values closer to zero count as zero


def rounded(value: Column, digits: int = DIGITS) -> Column:
    """A double rounded to significant digits, with tiny values as 0; infinities stay."""
    power = F.lit(digits - 1) - F.floor(F.log10(F.abs(value)))
    return F.when(F.abs(value) < SMALLEST, F.lit(0.0)).when(F.abs(value) == float("inf"), value).otherwise(F.rint(value * F.pow(F.lit(10.0), power)) / F.pow(F.lit(10.0), power))


def _counted(df: DataFrame, columns: list[str], group: Column, numbers: bool) -> DataFrame:
    """``place, value`` with the number of rows of each group that have it; missing values are left out."""
    cells = F.array(*[nan_to_null(col(c).cast("double")) if numbers else col(c) for c in columns])
    long = df.select(group.alias("first_group"), F.posexplode(cells).alias("place", "value")).where("value is not null")
    if numbers:
        long = long.withColumn("value", rounded(F.col("value")))  # here it is one expression, above one for each column
    return long.groupBy("place", "value").agg(
        F.count_if("first_group").alias("first"), F.count_if(~F.col("first_group")).alias("second")
    )


def _report(rows: DataFrame, sizes: DataFrame, distances: DataFrame, columns: list[str]) -> DataFrame:
    """A row for each column; ``rows`` has the size of both groups, ``sizes`` how many of these have a value."""
    def missing(name):
        return ((F.col(name) - F.coalesce(f"all_{name}", F.lit(0))) / F.nullif(name, F.lit(0))).alias(f"{name}_missing")

    names = F.posexplode(F.array(*[F.lit(c) for c in columns])).alias("place", "column_name")
    found = rows.select("first", "second", names).join(F.broadcast(sizes), "place", "left")
    found = found.join(distances.hint("shuffle_hash"), "place", "left")  # a sort would take memory beside that of the values
    return found.select("column_name", missing("first"), missing("second"), "shift")


def column_shifts(df: DataFrame, group: Column, columns: list[str], range_rows: int = RANGE_ROWS) -> DataFrame:
    """``column_name, first_missing, second_missing, shift`` for each of ``columns``.

    ``group`` is true for rows of the first group and false for the second. The
    shift of numbers is the largest gap between the groups' cumulative
    distributions (Kolmogorov-Smirnov), that of text half the sum of the gaps
    between the values' shares (total variation), null if a group has no value.

    Each distinct value is counted once for all columns together; the cumulative
    distributions then come from totals of value ranges, so no task holds a column.
    """
    fields = {f.name: f for f in df.schema.fields}
    numbers, texts = [c for c in columns if is_numeric(fields[c])], [c for c in columns if is_string(fields[c])]
    shared_dir(df.sparkSession)
    out = []
    rows = df.agg(F.count_if(group).alias("first"), F.count_if(~group).alias("second"), F.count("*").alias("rows")).where("rows > 0")

    def sized(counted: DataFrame) -> DataFrame:
        return counted.groupBy("place").agg(*[F.sum(c).alias(f"all_{c}") for c in ("first", "second")])

    def compared(values: DataFrame, sizes: DataFrame) -> DataFrame:
        return values.join(F.broadcast(sizes.where("all_first > 0 and all_second > 0")), "place")

    if numbers:
        counted = _counted(df, numbers, group, numbers=True).checkpoint()
        sizes = sized(counted)
        reached = compared(running_totals(counted, "value", ["first", "second"], ["place"], range_rows, stored=True), sizes)
        gap = F.abs(F.col("first_so_far") / F.col("all_first") - F.col("second_so_far") / F.col("all_second"))
        out.append(_report(rows, sizes, reached.groupBy("place").agg(F.max(gap).alias("shift")), numbers))
    if texts:
        counted = _counted(df, texts, group, numbers=False)
        sizes = sized(counted)
        gap = F.abs(F.col("first") / F.col("all_first") - F.col("second") / F.col("all_second"))
        out.append(_report(rows, sizes, compared(counted, sizes).groupBy("place").agg((F.sum(gap) / 2).alias("shift")), texts))
    return out[0] if len(out) == 1 else out[0].union(out[1])
