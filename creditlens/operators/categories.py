"""Category profiles: value counts, frequent categories, lumping and shares.

All work on a long (column_name, value) form made by one unpivot of the string
columns, so every column is counted in the same aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditlens.functions.columns import col, string_columns
from creditlens.operators.encode import NAN_LEVEL
from creditlens.operators.running import ranked

OTHER = "other"
MAX_SHOWN = 30
# Shares are compared exactly in integers: count / rows >= 15 / 1000.
MIN_SHARE_PER_MILLE = 15
# A column is left out of the distribution when 'other' reaches 60% of its rows.
OTHER_GATE_PERCENT = 60


def long_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value) for every non-null value of the string columns."""
    cols = list(columns) if columns is not None else string_columns(df)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in cols])
    return df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value").where(F.col("value").isNotNull())


def _count_order() -> list[Column]:
    return [F.col("count").desc(), F.col("value").asc()]


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count of each non-null value per string column, ranked by count then value.

    A column may hold any number of values: ranks are worked out in ranges.
    """
    counts = long_strings(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return ranked(counts, ["column_name"], *_count_order()).withColumn("rank", F.col("rank").cast("int"))


def top_categories(df: DataFrame, columns: Sequence[str] | None = None, max_shown: int = MAX_SHOWN) -> DataFrame:
    """Values kept by name in a chart: at most ``max_shown``, each >= 1.5% of non-null rows.

    Counts fall as the rank grows, so "stop at the first value below 1.5%" is a
    filter; it runs before the rank, leaving at most 66 values per column for
    the window.
    """
    counts = long_strings(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(*_count_order())
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("__nonnull"))  # a row for each column
    with_total = counts.join(F.broadcast(totals), "column_name")
    return (
        with_total.where(F.col("count") * 1000 >= F.col("__nonnull") * MIN_SHARE_PER_MILLE)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= max_shown)
        .select(
            "column_name", "value", "count",
            (F.col("count") / F.col("__nonnull")).alias("share"),
            "rank",
        )
    )


def kept_levels(top: DataFrame) -> dict[str, list[str]]:
    """The kept values per column; at most ``MAX_SHOWN`` per column reach the Spark driver."""
    out: dict[str, list[str]] = {}
    for r in top.select("column_name", "value").collect():
        out.setdefault(r["column_name"], []).append(r["value"])
    return out


def lump_rare_categories(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each string value outside its column's top categories becomes 'other'; NULL stays NULL."""
    cols = list(columns) if columns is not None else string_columns(df)
    kept = kept_levels(top_categories(df, cols))
    exprs = []
    for f in df.schema.fields:
        if f.name in cols:
            levels = kept.get(f.name, [])
            c = col(f.name)
            lumped = F.when(c.isNull(), F.lit(None).cast("string"))
            lumped = lumped.when(c.isin(levels), c) if levels else lumped
            exprs.append(lumped.otherwise(F.lit(OTHER)).alias(f.name))
        else:
            exprs.append(col(f.name))
    return df.select(*exprs)


def category_distribution(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Counts and percentages after lumping; a column is left out when 'other' holds >= 60%."""
    counts = long_strings(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    top = top_categories(df, columns).select("column_name", "value", F.lit(True).alias("__kept"))
    # The top list holds at most 30 rows per column: a bounded broadcast.
    lumped = (
        counts.join(F.broadcast(top), ["column_name", "value"], "left")
        .select(
            "column_name",
            F.when(F.col("__kept"), F.col("value")).otherwise(F.lit(OTHER)).alias("value"),
            "count",
        )
        .groupBy("column_name", "value")
        .agg(F.sum("count").alias("count"))
    )
    per_column = Window.partitionBy("column_name")
    total = F.sum("count").over(per_column)
    other = F.sum(F.when(F.col("value") == OTHER, F.col("count")).otherwise(0)).over(per_column)
    return (
        lumped.select("column_name", "value", "count", total.alias("__total"), other.alias("__other"))
        .where(F.col("__other") * 100 < F.col("__total") * OTHER_GATE_PERCENT)
        .select("column_name", "value", "count", (F.col("count") * 100.0 / F.col("__total")).alias("percent"))
    )


def category_shares(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key, the share of its rows in each level of each column (NULL as 'nan').

    Levels come from the whole table, so a key without a level gets share 0.
    Counts are kept in long form: levels are compared as exact text, and their
    number is bounded by nothing but the result.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(col(c), F.lit(NAN_LEVEL)).alias("value")) for c in columns])
    rows = df.where(col(key).isNotNull()).select(col(key).alias(key), F.explode(pairs).alias("p"))
    counts = rows.groupBy(col(key), F.col("p.column_name"), F.col("p.value")).agg(F.count("*").alias("n"))
    own = counts.groupBy(col(key), "column_name").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "n"))).alias("own"), F.sum("n").alias("total")
    )
    levels = df.select(F.explode(pairs).alias("p")).select("p.*").distinct()
    levels = levels.groupBy("column_name").agg(F.collect_list("value").alias("levels"))  # a row for each column
    spread = own.join(F.broadcast(levels), "column_name").select(col(key), "column_name", "own", "total", F.explode("levels").alias("value"))
    share = F.coalesce(F.try_element_at("own", F.col("value")), F.lit(0)) / F.col("total")
    return spread.select(col(key), "column_name", "value", share.alias("share"))


def outcome_rates(df: DataFrame, label: str, columns: list[str] | None = None) -> DataFrame:
    """How often ``label`` is 1 in each category: ``column_name, value, clients, defaults, default_rate``.

    Every exact text of every string column is a category, null among them. Rows
    with another label than 0 or 1 do not count. All columns share one aggregate.
    """
    columns = columns or string_columns(df)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in columns])).alias("cell")
    long = df.where(col(label).isin(0, 1)).select((col(label) == 1).alias("hit"), cells)
    counted = long.groupBy("cell.column_name", "cell.value").agg(F.count("*").alias("clients"), F.count_if("hit").alias("defaults"))
    return counted.withColumn("default_rate", F.col("defaults") / F.col("clients"))
