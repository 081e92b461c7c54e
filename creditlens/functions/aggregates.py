"""Aggregate specs: a mapping ``column -> [function, ...]`` expanded into Columns.

Functions and their rules (missing values are NULL after NaN cleaning):

    min, max   extremes of non-missing values
    mean       average of non-missing values
    sum        total; 0 when every value is missing
    var        sample variance; NULL below two values
    size       rows of the group, missing values included
    nunique    exact number of distinct non-missing values

Outputs are named ``{prefix}{column}_{FUNC}``. All functions are algebraic
(partial + final hash aggregate), except ``nunique`` which Spark plans with an
``Expand`` and a second aggregate; either way a hot key is pre-aggregated on the
map side, so a client holding a large share of the rows costs one partial row per
task, not one task holding all its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.columns import col, nan_to_null, numeric_columns

FUNCTIONS = ("min", "max", "mean", "sum", "var", "size", "nunique")

Spec = Mapping[str, Sequence[str]]


def _double_result(c: Column) -> Column:
    # inf - inf and var over infinities give NaN; NaN is reported as missing.
    return nan_to_null(c.cast("double"))


def stat(
    column: str,
    fn: str,
    data_type: T.DataType | None = None,
    as_double: bool = False,
    where: Column | None = None,
) -> Column:
    """One aggregate of ``column``; ``where`` restricts it to a row segment."""
    if fn not in FUNCTIONS:
        raise ValueError(f"unknown aggregate function {fn!r}; expected one of {FUNCTIONS}")
    x = col(column)
    if where is not None:
        x = F.when(where, x)
    if fn == "size":
        return F.count(F.lit(1)) if where is None else F.count_if(where)
    if fn == "nunique":
        return F.count_distinct(x)
    if fn == "mean":
        return _double_result(F.avg(x))
    if fn == "var":
        return _double_result(F.var_samp(x))
    if fn == "min":
        out = F.min(x)
    elif fn == "max":
        out = F.max(x)
    else:
        out = F.coalesce(F.sum(x), F.lit(0).cast(_sum_type(data_type)))
    fractional = isinstance(data_type, (T.FloatType, T.DoubleType))
    if as_double or fractional or data_type is None:
        return _double_result(out)
    return out


def _sum_type(data_type: T.DataType | None) -> str:
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "bigint"
    return "double"


def stat_columns(
    df: DataFrame,
    spec: Spec,
    prefix: str = "",
    as_double: bool = False,
    where: Column | None = None,
) -> list[Column]:
    """Expand a spec into aliased aggregate Columns over ``df``'s schema.

    With ``where``, every statistic covers only the rows of that segment and is
    NULL for a group without any such row (a sum too).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for column, fns in spec.items():
        if column not in types:
            raise KeyError(f"column {column!r} is not in the table")
        for fn in fns:
            c = stat(column, fn, types[column], as_double, where)
            if where is not None:
                c = F.when(F.count_if(where) > 0, c)
            out.append(c.alias(f"{prefix}{column}_{fn.upper()}"))
    return out


def grouped_stats(
    df: DataFrame,
    key: str,
    spec: Spec,
    prefix: str = "",
    as_double: bool = False,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Per-key statistics from a spec; rows with a NULL key are dropped."""
    return (
        df.where(col(key).isNotNull())
        .groupBy(col(key).alias(key))
        .agg(*stat_columns(df, spec, prefix, as_double), *extra)
    )


def segmented_stats(
    df: DataFrame,
    key: str,
    spec: Spec,
    segments: Mapping[str, Column | None],
    as_double: bool = True,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """The same spec once per segment, each under its own prefix, in one aggregate.

    ``segments`` maps a prefix to a row predicate (``None`` = all rows). A key
    with no row in a segment gets NULL in all of that segment's columns. This
    replaces filter + aggregate + join per segment with conditional aggregates:
    one scan and one shuffle however many segments there are.
    """
    exprs = []
    for prefix, predicate in segments.items():
        exprs.extend(stat_columns(df, spec, prefix, as_double, predicate))
    return (
        df.where(col(key).isNotNull())
        .groupBy(col(key).alias(key))
        .agg(*exprs, *extra)
    )


def all_column_spec(df: DataFrame, exclude: Sequence[str], fns=("min", "max", "mean", "sum", "var")) -> dict:
    """A spec applying ``fns`` to every numeric column not in ``exclude``."""
    return {c: list(fns) for c in numeric_columns(df, exclude)}
