"""Running totals and exact quantiles of any number of rows, without a window over a whole group.

Rows are cut into value ranges of about a million rows at approximate quantiles.
Each range adds up its own rows in order; the totals of the ranges, one small row
each, say where a range starts. More rows give more ranges, so tasks stay the
same size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import shared_dir

RANGE_ROWS = 1_000_000


def _cuts_up_to(value: Column, cuts: Column, most: int) -> Column:
    """How many of the ascending ``cuts``, ``most`` of them, are not above ``value``, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(most.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - 1) <= value, at + step).otherwise(at))


def in_ranges(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` with ``range``: rows of a smaller range come first by ``order``, which may hold any types.

    Spark chooses the ranges, as many as it takes for tasks of equal size. They are
    checkpointed, so that a task that is run again finds its rows in the same range.
    """
    shared_dir(df.sparkSession)
    return df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()


def ranked(df: DataFrame, keys: Sequence[str], *order: Column) -> DataFrame:
    """``df`` with ``rank``: each row's place from 1 among the rows of its ``keys`` by ``order``.

    No two rows of ``keys``, which are not null, are equal in ``order``. A key with very
    many rows is ranked by many tasks.
    """
    placed = in_ranges(df, *keys, *order)
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*keys, "range").agg(F.count("*").alias("__rows"))
    starts = sizes.select(*keys, "range", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy(*keys, "range").orderBy(*order))
    return placed.withColumn("__place", within).join(starts, [*keys, "range"]).select(*df.columns, (F.col("__before") + F.col("__place")).alias("rank"))


def running_totals(df: DataFrame, order: str, sums: Sequence[str], keys: Sequence[str] = (), range_rows: int = RANGE_ROWS, stored: bool = False) -> DataFrame:
    """``df`` with ``<c>_so_far`` for each column c of ``sums``: its total over the rows up to this one.

    Rows are taken by ascending ``order``, whose values are numbers, not null and
    unique within ``keys``. Keys are not null. The cuts between ranges, one number
    for each range, pass through the Spark driver, so that all steps use the same.
    ``df`` is read several times, so it is checkpointed unless its rows are ``stored``.
    """
    df = df.withColumn("__all", F.lit(0))
    keys = ["__all", *keys]
    if not stored:
        shared_dir(df.sparkSession)
        df = df.checkpoint()
    largest = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    ranges = largest // range_rows + 1
    if ranges == 1:
        whole = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns({f"{c}_so_far": F.sum(c).over(whole) for c in sums}).drop("__all")
    shares = F.array(*[F.lit(i / ranges) for i in range(ranges)])
    cuts = df.groupBy(*keys).agg(F.percentile_approx(order, shares, 100 * ranges).alias("__cuts"))
    cuts = df.sparkSession.createDataFrame(cuts.collect(), cuts.schema)
    place = _cuts_up_to(F.col(order), F.col("__cuts"), ranges)
    ranged = df.join(F.broadcast(cuts), keys).withColumn("__range", place).drop("__cuts")
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*keys, "__range").agg(*[F.sum(c).alias(f"__{c}") for c in sums])
    starts = totals.select(*keys, "__range", *[F.coalesce(F.sum(f"__{c}").over(earlier), F.lit(0)).alias(f"__{c}") for c in sums])
    within = Window.partitionBy(*keys, "__range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    so_far = {f"{c}_so_far": F.col(f"__{c}") + F.sum(c).over(within) for c in sums}
    return ranged.join(F.broadcast(starts), [*keys, "__range"]).withColumns(so_far).drop("__all", "__range", *[f"__{c}" for c in sums])


def exact_quantiles(long: DataFrame, keys: Sequence[str], shares: Sequence[float], range_rows: int = RANGE_ROWS) -> DataFrame:
    """``keys, n, q``: the number of values of each group and its quantiles at ``shares``.

    ``long`` holds ``value``, neither null nor NaN. Between two values a quantile
    is interpolated linearly, at position share * (n - 1).
    """
    counted = long.groupBy(*keys, "value").agg(F.count("*").alias("rows"))
    placed = running_totals(counted, "value", ["rows"], keys, range_rows)
    placed = placed.join(F.broadcast(placed.groupBy(*keys).agg(F.max("rows_so_far").alias("n"))), list(keys))
    ends = []
    for i, share in enumerate(shares):
        position = (F.col("n") - 1) * F.lit(share)
        for name, rank in (("low", F.floor(position)), ("high", F.ceil(position))):
            ends.append(F.min(F.when(F.col("rows_so_far") > rank, F.col("value"))).alias(f"{name}_{i}"))
    found = placed.groupBy(*keys, "n").agg(*ends)
    quantiles = []
    for i, share in enumerate(shares):
        low, high, position = F.col(f"low_{i}"), F.col(f"high_{i}"), (F.col("n") - 1) * F.lit(share)
        between = (F.ceil(position) - position) * low + (position - F.floor(position)) * high
        quantiles.append(F.when(low == high, low).otherwise(between))
    return found.select(*keys, "n", F.array(*quantiles).alias("q"))
