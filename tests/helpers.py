"""Shared test helpers: compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from speechframe.schemas import TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per corpus table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame, cols) -> list:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(sdf, cols=None) -> list:
    pdf = sdf.toPandas()
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return rows(pdf, cols or list(pdf.columns))


def sql_rows(root: str, sql: str, cols) -> list:
    pdf = duck(root).execute(sql).fetchdf()
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return rows(pdf, cols)


def assert_same(sdf, root: str, sql: str):
    cols = sdf.columns
    got = spark_rows(sdf, cols)
    want = sql_rows(root, sql, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
