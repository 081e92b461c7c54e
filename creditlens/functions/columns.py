"""Column-level rules shared by every job.

Missing values: the source systems deliver both NULL and floating NaN for "no
value". In Spark NaN is an ordinary value (it wins ``max`` and poisons
``avg``), so doubles are normalised with :func:`nan_to_null` on the way in,
and every double result is normalised again on the way out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType,
)

# Day columns of earlier applications where 365243 stands for "no date".
NO_DATE_SENTINEL = 365243

POS_INF = float("inf")
NEG_INF = float("-inf")


def col(name: str) -> Column:
    """Reference a column whose name may hold spaces, dots or other symbols."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_string(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.StringType)


def is_numeric(field: T.StructField) -> bool:
    return isinstance(field.dataType, NUMERIC_TYPES)


def is_fractional(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.FloatType, T.DoubleType))


def string_columns(df: DataFrame) -> list[str]:
    """String columns, in table order."""
    return [f.name for f in df.schema.fields if is_string(f)]


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Numeric columns not in ``exclude``, in table order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f) and f.name not in skip]


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column, keeping names and order."""
    exprs = []
    for f in df.schema.fields:
        if is_fractional(f):
            exprs.append(nan_to_null(col(f.name)).cast(f.dataType).alias(f.name))
        else:
            exprs.append(col(f.name))
    return df.select(*exprs)


def is_missing(c: Column, data_type: T.DataType) -> Column:
    """NULL, or NaN for floating columns."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator with the division rules of the feature tables.

    x/0 is +inf or -inf by the sign of x, 0/0 is NULL, and NULL in either
    operand gives NULL. Written as a CASE so ANSI mode never raises.
    """
    n = numerator.cast("double")
    d = denominator.cast("double")
    return (
        F.when(d == 0, F.when(n > 0, F.lit(POS_INF)).when(n < 0, F.lit(NEG_INF)))
        .otherwise(F.try_divide(n, d))
    )


def positive_part(c: Column) -> Column:
    """The value when it is above 0, else 0; a missing value also gives 0."""
    return F.when(c > 0, c).otherwise(F.lit(0))


def sentinel_to_null(c: Column, sentinel: int = NO_DATE_SENTINEL) -> Column:
    """A sentinel value becomes NULL."""
    return F.nullif(c, F.lit(sentinel))


def any_true(conditions: list[Column]) -> Column:
    """OR of many conditions as one flat expression.

    ``greatest`` over 0/1 flags keeps the predicate a single node: the
    optimizer would rewrite a NOT over a long OR into a conjunction and
    rebuild it as a left-deep chain of hundreds of ANDs, deep enough to
    overflow the planner's recursion on wide feature tables.
    """
    flags = [F.coalesce(c.cast("int"), F.lit(0)) for c in conditions]
    if not flags:
        return F.lit(False)
    if len(flags) == 1:
        return flags[0] == 1
    return F.greatest(*flags) == 1


def is_unusable(c: Column, data_type: T.DataType) -> Column:
    """Missing (NULL, NaN) or, for floating columns, infinite."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(POS_INF))
    return c.isNull()
