"""Helpers shared by the tests: a local session and order-insensitive comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["sales_lines", "load_rows", "cadastro", "column_catalog", "lake_columns",
          "tbl_exemplo_pedidos", "file_raw_pedidos", "workbooks", "lookup_requests",
          "http_responses"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required environment variable)."""
    return os.environ["TEST_DATA_DIR"]


def normal(value):
    """A comparable, hashable form of one value."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, (decimal.Decimal, float, np.floating)):
        return round(float(value), 6)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        if len(value) and isinstance(value[0], tuple) and len(value[0]) == 2 and not isinstance(value, np.ndarray):
            return tuple(sorted((k, normal(v)) for k, v in value))
        return tuple(normal(v) for v in value)
    return value


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(normal(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(sql: str, data_dir: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    rel = con.sql(sql)
    names = rel.columns
    records = [dict(zip(names, r)) for r in rel.fetchall()]
    return rows_of(records, columns)


def diff(got: list[tuple], expected: list[tuple], limit: int = 3) -> str:
    gs, es = set(got), set(expected)
    extra = [r for r in got if r not in es][:limit]
    missing = [r for r in expected if r not in gs][:limit]
    return f"{len(got)} vs {len(expected)} rows; unexpected {extra}; missing {missing}"
