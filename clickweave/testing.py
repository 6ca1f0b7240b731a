"""Helpers for comparing a query's rows with a reference result.

Used by the test-suite: run reference SQL in DuckDB over the same Parquet
tables and compare row multisets with the Spark result.
"""

from __future__ import annotations

import datetime
import glob
import os

import pandas as pd
from pyspark.sql import DataFrame


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each ``<root>/<table>.parquet`` as a view named ``table``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _plain(v):
    """Dates and datetimes as epoch microseconds; NaN as None."""
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, (datetime.datetime, datetime.date)):
        return int(pd.Timestamp(v).value // 1000)
    return v


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object:
            out[c] = s.map(_plain)
        elif pd.api.types.is_numeric_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object).where(s.notna(), None)
    out = out.astype(object).where(out.notna(), None)
    key = out.map(lambda v: (0, "") if v is None else (1, repr(v)) if not isinstance(v, str) else (1, v))
    order = key.apply(tuple, axis=1).sort_values().index
    return out.loc[order].reset_index(drop=True)


def spark_frame(df: DataFrame) -> pd.DataFrame:
    return df.toPandas()


def diff_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> str:
    """Empty string when both hold the same rows (any order), else a short description."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    a, e = _normal(actual), _normal(expected)
    bad = [i for i in range(len(a)) if list(a.iloc[i]) != list(e.iloc[i])]
    if bad:
        i = bad[0]
        return f"{len(bad)} rows differ; first: {list(a.iloc[i])} vs {list(e.iloc[i])}"
    return ""
