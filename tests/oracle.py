"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, data_dir: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        pattern = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(float(a)) or math.isinf(float(b)):
            return float(a) == float(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: list[str] | None) -> None:
    """Same columns in the same order and the same rows (by key, or as a multiset)."""
    assert list(spark_pdf.columns) == list(duck_pdf.columns)
    assert len(spark_pdf) == len(duck_pdf)
    order = key or list(spark_pdf.columns)
    left = spark_pdf.astype(object).sort_values(order, na_position="first", key=_sort_key).reset_index(drop=True)
    right = duck_pdf.astype(object).sort_values(order, na_position="first", key=_sort_key).reset_index(drop=True)
    for i in range(len(left)):
        for c in left.columns:
            assert _close(left.at[i, c], right.at[i, c]), (i, c, left.iloc[i].to_dict(), right.iloc[i].to_dict())


def _sort_key(s: pd.Series) -> pd.Series:
    return s.map(lambda v: (1, round(float(v), 6)) if isinstance(v, (int, float)) and _norm(v) is not None else (0, 0.0) if _norm(v) is None else (2, str(v)))
