"""Pearson correlation of every pair of columns, each over the rows where both have a value.

Leaving out a row for one missing value would leave hardly any, so every pair has
its own rows, and with them its own means and deviations. All of these are sums
over masked matrix products: a task adds up one set of p x p sums for its rows,
and the sets are joined column by column. No pair becomes a row before the end.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import col

ROWS_AT_ONCE = 2048
#: A variance below these shares of the centred and of the original squared values, or below the last number, is what
#: rounding leaves of a constant.
CONSTANT, CONSTANT_VALUE, NOTHING = 1e-12, 1e-24, 1e-18
_SUMS = ["n", "a", "b", "aa", "bb", "ab"]


def _values(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of a matrix, with NaN for whatever is no finite number."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return np.where(np.isfinite(values), values, np.nan)


def _column_sums(width: int):
    def mapper(batches):
        total = np.zeros((2, width))
        for batch in batches:
            x = _values(batch.column(0), width)
            known = ~np.isnan(x)
            total += np.stack([known.sum(axis=0), np.where(known, x / len(x), 0.0).sum(axis=0) * len(x)]) if len(x) else 0
        yield pa.record_batch({"place": pa.array(np.arange(width, dtype=np.int32)), "n": pa.array(total[0]), "total": pa.array(total[1])})

    return mapper


def _pair_sums(centre: np.ndarray, scale: np.ndarray):
    """One row for each column a, with the sums of a and every column b over the rows where both are known."""

    def mapper(batches):
        width = len(centre)
        total = np.zeros((len(_SUMS), width, width))
        for batch in batches:
            values = _values(batch.column(0), width)
            for at in range(0, len(values), ROWS_AT_ONCE):
                x = (values[at : at + ROWS_AT_ONCE] - centre) / scale
                known = (~np.isnan(x)).astype(np.float64)
                x = np.nan_to_num(x, nan=0.0)
                total += [known.T @ known, x.T @ known, known.T @ x, (x * x).T @ known, known.T @ (x * x), x.T @ x]
        rows = {name: pa.ListArray.from_arrays(pa.array(np.arange(width + 1) * width, pa.int32()), pa.array(sums.ravel())) for name, sums in zip(_SUMS, total, strict=True)}
        yield pa.record_batch({"place": pa.array(np.arange(width, dtype=np.int32)), **rows})

    return mapper


def _varies(n, total, squares, centre, scale) -> np.ndarray:
    """Whether a column takes more than one value in each set of ``n`` rows, from the sums of its centred values."""
    spread = squares / n - (total / n) ** 2
    original = scale**2 * squares / n + 2 * centre * scale * total / n + centre**2
    return (spread > CONSTANT * squares / n) & (spread * scale**2 > np.maximum(NOTHING, CONSTANT_VALUE * original))


def _correlated(centre: np.ndarray, scale: np.ndarray):
    """The coefficients of one column with those after it, from the tasks' sums."""

    def joined(key, rows):
        return _coefficients(key[0].as_py(), rows, centre, scale)

    return joined


def _coefficients(place: int, rows: pa.Table, centre: np.ndarray, scale: np.ndarray) -> pa.Table:
    n, a, b, aa, bb, ab = (np.sum(rows[name].combine_chunks().flatten().to_numpy().reshape(len(rows), -1), axis=0)[place + 1 :] for name in _SUMS)
    some = np.maximum(n, 1)
    spread_a, spread_b = aa / some - (a / some) ** 2, bb / some - (b / some) ** 2
    known = (n >= 2) & _varies(some, a, aa, centre[place], scale[place]) & _varies(some, b, bb, centre[place + 1 :], scale[place + 1 :])
    together = ab / some - a / some * (b / some)
    found = np.clip(together / np.sqrt(np.where(known, spread_a * spread_b, 1.0)), -1, 1)
    others = np.arange(place + 1, place + 1 + len(n), dtype=np.int32)
    return pa.table({"a": pa.array(np.full(len(n), place, np.int32)), "b": pa.array(others), "rows": pa.array(n.astype(np.int64)), "correlation": pa.array(found, mask=~known)})


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_a, column_b, rows, correlation`` for each pair of ``columns``, the smaller name first.

    ``rows`` have a finite value in both columns; null, NaN and infinite values
    count as missing. The coefficient is null with fewer than two rows or where a
    column is constant in them. Reads ``df`` twice: the first pass finds each
    column's mean, as sums of values far from zero would lose precision.
    """
    names = sorted(columns)
    vectors = df.select(F.array(*[col(c).cast("double") for c in names]).alias("v"))
    sums = vectors.mapInArrow(_column_sums(len(names)), "place int, n double, total double")
    means = {r.place: r.total / r.n if r.n else 0.0 for r in sums.groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()}
    centre = np.array([means.get(i, 0.0) for i in range(len(names))])
    scale = np.maximum(np.abs(centre), 1e-3)
    pairs = vectors.mapInArrow(_pair_sums(centre, scale), "place int, " + ", ".join(f"{c} array<double>" for c in _SUMS))
    found = pairs.groupBy("place").applyInArrow(_correlated(centre, scale), "a int, b int, rows long, correlation double")
    name = F.array(*[F.lit(c) for c in names])
    return found.select(F.element_at(name, F.col("a") + 1).alias("column_a"), F.element_at(name, F.col("b") + 1).alias("column_b"), "rows", "correlation")
