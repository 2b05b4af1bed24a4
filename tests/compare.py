"""Helpers to compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ("metrics", "metrics_batch", "datapoints", "run_requests")


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    out = con.sql(sql).df()
    return _naive_utc(out)


def _naive_utc(df: pd.DataFrame) -> pd.DataFrame:
    """Timestamps as naive UTC datetimes, dates as midnight datetimes."""
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        elif df[c].dtype == object:
            sample = df[c].dropna()
            if len(sample) and isinstance(sample.iloc[0], datetime.date):
                df[c] = pd.to_datetime(df[c])
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].astype("datetime64[us]")
    return df


def spark_pdf(df) -> pd.DataFrame:
    return _naive_utc(df.toPandas())


def _key(series: pd.Series) -> pd.Series:
    if pd.api.types.is_float_dtype(series):
        return series.map(lambda v: None if pd.isna(v) else float(f"{v:.6g}"))
    if pd.api.types.is_datetime64_any_dtype(series):
        return series.astype("int64", errors="ignore") if not series.isna().any() else series.astype(str)
    return series.astype(str)


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    keys = pd.DataFrame({c: _key(df[c]).astype(str) for c in df.columns})
    order = keys.sort_values(list(keys.columns), kind="mergesort").index
    return df.loc[order].reset_index(drop=True)


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Equal as multisets of rows; float columns compared with a tolerance."""
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    a, b = _sorted(left), _sorted(right)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xf, yf = x.astype("float64").to_numpy(), y.astype("float64").to_numpy()
            same = np.isclose(xf, yf, rtol=rtol, atol=atol, equal_nan=True)
            assert same.all(), f"column {c}: {np.flatnonzero(~same)[:5]} {xf[~same][:5]} {yf[~same][:5]}"
        else:
            xs = x.astype(object).where(x.notna(), None).astype(str)
            ys = y.astype(object).where(y.notna(), None).astype(str)
            bad = (xs != ys).to_numpy()
            assert not bad.any(), f"column {c}: {list(xs[bad][:5])} against {list(ys[bad][:5])}"
