"""Helpers that compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

RAW = ["lms_loan_daily", "feature_clickstream", "features_attributes", "features_financials"]


def duckdb_rows(sql: str, folder: str, tables=RAW) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(f"{float(v):.{digits}g}")
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 9, columns: bool = True) -> int:
    """Assert that ``spark_df`` and the DuckDB ``sql`` give the same multiset of rows."""
    got_cols = spark_df.columns
    want_cols, want = duckdb_rows(sql, folder)
    if columns:
        assert got_cols == want_cols, (got_cols, want_cols)
    got = [tuple(r) for r in spark_df.collect()]
    g, w = normalize(got, digits), normalize(want, digits)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} duckdb {len(want)}\nonly spark: {extra}\nonly duckdb: {missing}"
        )
    return len(got)
