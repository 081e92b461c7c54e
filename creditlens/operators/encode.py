"""One-hot encoding split into a fitted vocabulary and a lazy projection.

Spark needs an output schema before it runs, while the indicator columns of an
encoding depend on the data. So encoding is two steps:

1. :func:`fit_vocabulary` runs one distributed ``distinct`` over all string
   columns together and brings the (bounded, size-checked) levels to the Spark
   driver.
2. :func:`one_hot_encode` and :func:`share_columns` turn the vocabulary into
   plain Column expressions, which stay inside whole-stage codegen.

Indicator names are ``{column}_{value}`` with the raw value text, plus
``{column}_nan`` for missing values. Two names equal apart from case (Spark
resolves names case-insensitively), or a real value ``nan``, are an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.columns import col, string_columns

NAN_LEVEL = "nan"
DEFAULT_MAX_LEVELS = 1000


@dataclass(frozen=True)
class Vocabulary:
    """Sorted levels of each encoded string column, in table order."""

    levels: dict[str, list[str]] = field(default_factory=dict)
    nan_as_category: bool = True

    @property
    def columns(self) -> list[str]:
        return list(self.levels)

    def entries(self) -> list[tuple[str, str | None, str]]:
        """(column, value, indicator name) in encoding order; value None is the null level."""
        out = []
        for c, values in self.levels.items():
            out.extend((c, v, f"{c}_{v}") for v in values)
            if self.nan_as_category:
                out.append((c, None, f"{c}_{NAN_LEVEL}"))
        return out

    def indicator_names(self) -> list[str]:
        return [name for _, _, name in self.entries()]


def fit_vocabulary(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    nan_as_category: bool = True,
    max_levels: int = DEFAULT_MAX_LEVELS,
    check_names: Sequence[str] = (),
) -> Vocabulary:
    """Distinct non-null levels of each string column, sorted ascending.

    One job for all columns: unpivot to (column, value), drop nulls, distinct
    (pre-aggregated per partition). At most ``max_levels`` levels per column
    reach the Spark driver; more is an error, since each level becomes a column.
    """
    cols = list(columns) if columns is not None else string_columns(df)
    levels: dict[str, list[str]] = {c: [] for c in cols}
    if cols:
        pairs = (
            df.select(
                F.explode(
                    F.array(*[
                        F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value"))
                        for c in cols
                    ])
                ).alias("p")
            )
            .select("p.column_name", "p.value")
            .where(F.col("value").isNotNull())
            .distinct()
        )
        budget = max_levels * len(cols)
        rows = pairs.limit(budget + 1).collect()
        if len(rows) > budget:
            raise ValueError(f"more than {max_levels} levels per column on average; not encodable")
        for r in rows:
            levels[r["column_name"]].append(r["value"])
        for c in cols:
            if len(levels[c]) > max_levels:
                raise ValueError(f"column {c!r} has more than {max_levels} levels; not encodable")
            levels[c].sort()
    vocab = Vocabulary(levels, nan_as_category)
    _check_names(vocab, check_names)
    return vocab


def _check_names(vocab: Vocabulary, other_columns: Sequence[str]) -> None:
    seen: dict[str, str] = {c.lower(): c for c in other_columns}
    for c, v, name in vocab.entries():
        if v is not None and v == NAN_LEVEL and vocab.nan_as_category:
            raise ValueError(f"column {c!r} holds a real value 'nan', which clashes with the missing level")
        low = name.lower()
        if low in seen:
            raise ValueError(f"indicator {name!r} collides with {seen[low]!r} (names differ only in case)")
        seen[low] = name


def vocabulary_frame(spark: SparkSession, vocab: Vocabulary) -> DataFrame:
    """The vocabulary as a table: column_name, value, indicator, position from 1."""
    rows = [(c, v if v is not None else NAN_LEVEL, name, i + 1) for i, (c, v, name) in enumerate(vocab.entries())]
    schema = "column_name string, value string, indicator string, position int"
    return spark.createDataFrame(rows, schema)


def indicator(column: str, value: str | None) -> Column:
    """1 where the column equals the level (NULL matches the null level), else 0."""
    if value is None:
        return col(column).isNull().cast("int")
    return col(column).eqNullSafe(F.lit(value)).cast("int")


def indicator_columns(vocab: Vocabulary) -> list[Column]:
    return [indicator(c, v).alias(name) for c, v, name in vocab.entries()]


def one_hot_encode(df: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Drop each encoded string column and append its indicators at the end.

    Values outside the vocabulary give zeros in every indicator of the column.
    """
    encoded = set(vocab.columns)
    kept = [col(f.name) for f in df.schema.fields if f.name not in encoded]
    return df.select(*kept, *indicator_columns(vocab))


def share_columns(vocab: Vocabulary, prefix: str = "", suffix: str = "_MEAN", where: Column | None = None) -> list[Column]:
    """Per-group row share of each level, as aggregate Columns.

    ``{prefix}{column}_{value}{suffix}`` = mean of the level's indicator over
    the group's rows; shares of one column add up to 1 when the null level is
    included.
    """
    out = []
    for c, v, name in vocab.entries():
        flag = indicator(c, v)
        if where is not None:
            flag = F.when(where, flag)
        out.append(F.avg(flag).alias(f"{prefix}{name}{suffix}"))
    return out


def string_vocabulary_schema() -> T.StructType:
    return T.StructType([
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ])
