"""Test helpers: DuckDB over the landed tables and frame comparison with float tolerance."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "flight_list",
    "file_listing",
    "core_samples",
    "nitrate_samples",
    "fgga_samples",
    "instrument_text",
    "bottle_results",
    "region_vertices",
    "size_bounds",
)


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck(root: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp,)):
        if v is pd.NaT:
            return None
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return int(ts.value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
        return int(ts.value // 1000)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v.asDict().values())
    return v


def rows_of_spark(df) -> list[tuple]:
    cols = df.columns
    return [tuple(_norm_value(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm_value(r[i]) for i in idx) for r in data]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-7, abs_=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str], rel=1e-7, abs_=1e-7) -> None:
    assert len(actual) == len(expected), f"row count {len(actual)} != expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(columns, ra, re_):
            assert _close(x, y, rel, abs_), f"row {i} column {c}: {x!r} != {y!r}\nactual {ra}\nexpected {re_}"
