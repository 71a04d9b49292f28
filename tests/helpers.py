"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["stock_topic", "company_topic", "stock_values", "schema_registry", "stock_docs", "stock_preview"]


def duck(tables_dir: str, tables: list[str] = TABLES) -> duckdb.DuckDBPyConnection:
    """Views of the tables, each a Parquet file or a folder of them."""
    con = duckdb.connect()
    for t in tables:
        files = f"{tables_dir}/{t}.parquet"
        files += "/*.parquet" if os.path.isdir(files) else ""
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{files}')")
    return con


def _norm(v):
    if v is None:
        return ("n",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("n",)
        if math.isinf(v):
            return ("f", v)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, pd.Timestamp):
        return ("t", v.to_datetime64().astype("datetime64[us]").astype("int64").item())
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(f"{float(v):.9g}"))
    return ("s", str(v))


def rows_of(df: pd.DataFrame) -> list:
    df = df.astype(object).where(pd.notnull(df), None)
    return sorted(tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None))


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    a, b = rows_of(got), rows_of(want)
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[0]}"
