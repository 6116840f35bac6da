"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import os
from datetime import date

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for col in frame.columns:
        s = frame[col]
        if s.dtype == object and len(s) and all(isinstance(v, date) for v in s.head(1000)):
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
            out[col] = s.astype("Int64")
        elif pd.api.types.is_float_dtype(s) and s.dtype == np.float32:
            out[col] = s.astype("float64")
        elif pd.api.types.is_integer_dtype(s) or str(s.dtype).startswith(("Int", "UInt")):
            out[col] = s.astype("Int64")
        elif pd.api.types.is_bool_dtype(s):
            out[col] = s.astype("boolean")
        elif s.dtype == object and any(isinstance(v, (list, tuple, np.ndarray, dict)) for v in s.head(1000)):
            out[col] = s.map(_plain)
        else:
            out[col] = s
    return pd.DataFrame(out)


def _plain(value):
    """Nested values (arrays of structs) as comparable text."""
    if value is None or value is pd.NA or (isinstance(value, float) and np.isnan(value)):
        return None
    if isinstance(value, np.ndarray):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return repr([_plain_item(v) for v in value])
    return repr(_plain_item(value))


def _plain_item(v):
    if hasattr(v, "asDict"):
        return sorted(v.asDict().items())
    if isinstance(v, dict):
        return sorted(v.items())
    return v


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal as multisets of rows, doubles compared with a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = _normalise(actual)
    e = _normalise(expected)
    float_cols = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) and a[c].dtype == np.float64
                  and not (expected[c].dtype == np.float32 or actual[c].dtype == np.float32)]
    exact_cols = [c for c in a.columns if c not in float_cols]
    key = lambda f: f.sort_values(exact_cols + float_cols, na_position="first", kind="mergesort").reset_index(drop=True)
    a, e = key(a), key(e)
    for col in exact_cols:
        left = a[col].astype(object).where(a[col].notna(), None).tolist()
        right = e[col].astype(object).where(e[col].notna(), None).tolist()
        if left != right:
            bad = [i for i, (x, y) in enumerate(zip(left, right)) if x != y][:5]
            raise AssertionError(f"column {col} differs at rows {bad}: "
                                 f"{[left[i] for i in bad]} vs {[right[i] for i in bad]}")
    for col in float_cols:
        np.testing.assert_allclose(a[col].astype(float), e[col].astype(float), rtol=rel, equal_nan=True)
