"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["assessments", "lots", "abatements", "districts", "address_queries", "map_requests",
          "building_permits", "report_opens"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    if hasattr(v, "as_tuple"):  # decimal
        return float(v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if hasattr(a, "timestamp") and hasattr(b, "timestamp"):
        return abs(pd.Timestamp(a).tz_localize(None) - pd.Timestamp(b).tz_localize(None)).total_seconds() < 1e-6 \
            if pd.Timestamp(a).tzinfo is None or pd.Timestamp(b).tzinfo is None \
            else pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows(df_rows, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df_rows]


def _sort_key(row):
    return tuple((x is None, f"{x:.15e}" if isinstance(x, float) else str(x)) for x in row)


def assert_same(spark_df, con, sql: str, check_columns: bool = True) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows
    (doubles within 1e-9); returns the row count."""
    got = spark_df.collect()
    columns = spark_df.columns
    rel = con.sql(sql)
    expected_cols = rel.columns
    if check_columns:
        assert columns == expected_cols, (columns, expected_cols)
    exp = rel.fetchall()
    a = sorted(rows([r.asDict(recursive=True) for r in got], columns), key=_sort_key)
    b = sorted([tuple(_norm(x) for x in r) for r in exp], key=_sort_key)
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(a)
