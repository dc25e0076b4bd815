"""Comparison helpers shared by the tests."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd


def duck_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("retail_lines", "view_requests", "focus_markets"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _cell(x):
    if x is None or x is np.ma.masked or (isinstance(x, float) and np.isnan(x)):
        return "null"
    if isinstance(x, (float, np.floating)):
        return f"{float(x):.9g}"
    return str(x)


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    """Arrays become comparable text (elements rounded to 9 significant digits)."""
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(
                lambda v: "[" + ",".join(_cell(x) for x in v) + "]" if isinstance(v, (list, tuple, np.ndarray)) else v
            )
    return df


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9) -> None:
    assert set(got.columns) == set(want.columns), (list(got.columns), list(want.columns))
    want = want[list(got.columns)]
    got, want = _norm(got), _norm(want)
    keys = [c for c in got.columns if got[c].dtype.kind != "f"] or list(got.columns)
    got = got.sort_values(keys, na_position="first").reset_index(drop=True)
    want = want.sort_values(keys, na_position="first").reset_index(drop=True)
    assert len(got) == len(want), f"rows {len(got)} != {len(want)}"
    for c in got.columns:
        a, b = got[c], want[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            a = pd.to_numeric(a, errors="coerce")
            b = pd.to_numeric(b, errors="coerce")
            ok = np.isclose(a, b, rtol=rtol, atol=1e-9) | (a.isna() & b.isna())
        else:
            ok = (a.isna() & b.isna()) | (a.astype(str) == b.astype(str))
        assert ok.all(), f"column {c}: {list(zip(a[~ok][:5], b[~ok][:5]))}"
