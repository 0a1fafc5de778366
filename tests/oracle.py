"""Comparison of a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd

REL_TOL = 1e-5
ABS_TOL = 1e-6


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(frame: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for name in frame.columns:
        col = frame[name]
        if isinstance(col.dtype, pd.DatetimeTZDtype):
            col = col.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(col.dtype):
            col = col.astype("datetime64[us]").astype("int64").astype("float64").where(col.notna(), np.nan)
        elif col.dtype == object:
            col = col.map(_plain)
            if len(col) and col.map(lambda v: v is None or isinstance(v, float)).all():
                col = col.astype("float64")
        elif pd.api.types.is_bool_dtype(col.dtype):
            col = col.astype("object")
        elif pd.api.types.is_numeric_dtype(col.dtype):
            col = col.astype("float64")
        out[name] = col
    return pd.DataFrame(out)


def _plain(value):
    if value is None or (isinstance(value, float) and np.isnan(value)):
        return value
    if isinstance(value, (list, tuple, np.ndarray)):
        return repr([_plain(v) for v in list(value)])
    if hasattr(value, "isoformat"):
        stamp = pd.Timestamp(value)
        if stamp.tzinfo is not None:
            stamp = stamp.tz_convert("UTC").tz_localize(None)
        return float(stamp.value // 1000)
    if isinstance(value, (np.integer, np.floating)):
        return float(value)
    return value


def _sortable(frame: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    tokens = pd.DataFrame(index=frame.index)
    for name in keys:
        col = frame[name]
        tokens[name + "__null"] = col.isna()
        if pd.api.types.is_float_dtype(col.dtype):
            tokens[name] = col.round(6).fillna(0.0)
        else:
            tokens[name] = col.map(lambda v: "" if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
    order = tokens.sort_values(list(tokens.columns), kind="mergesort").index
    return frame.loc[order].reset_index(drop=True)


def assert_same_rows(df, sql: str, data_dir: str, keys: list[str] | None = None):
    """The Spark frame and the SQL give the same columns and the same multiset of rows."""
    expected = duckdb_over(data_dir).execute(sql).df()
    assert list(df.columns) == list(expected.columns), f"columns differ: {df.columns} vs {list(expected.columns)}"
    actual = df.toPandas()
    assert len(actual) == len(expected), f"row counts differ: spark {len(actual)} vs sql {len(expected)}"
    actual, expected = _normalize(actual), _normalize(expected)
    order = list(keys or []) + [c for c in actual.columns if c not in (keys or [])]
    actual, expected = _sortable(actual, order), _sortable(expected, order)
    for name in actual.columns:
        a, e = actual[name], expected[name]
        if pd.api.types.is_float_dtype(a.dtype) and pd.api.types.is_float_dtype(e.dtype):
            same = np.isclose(a.to_numpy(), e.to_numpy(), rtol=REL_TOL, atol=ABS_TOL, equal_nan=True)
        else:
            same = np.array([(x is None and y is None) or x == y or (
                isinstance(x, float) and isinstance(y, float) and np.isnan(x) and np.isnan(y))
                for x, y in zip(a.tolist(), e.tolist())])
        if not same.all():
            i = int(np.argmin(same))
            raise AssertionError(
                f"column {name} differs at sorted row {i}:\n spark {actual.iloc[i].to_dict()}\n   sql {expected.iloc[i].to_dict()}"
            )
