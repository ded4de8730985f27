"""Compare a Spark DataFrame with the result of a DuckDB query over the same tables.

The tables are registered in DuckDB as views under their own names.  Rows are compared as
multisets: both sides are sorted on every column after normalising types, and floating
values are compared with a small relative tolerance.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

TABLES = ("photon_events", "fits_files", "landed_files", "count_store", "sky_markers", "photon_runs", "store_weeks", "reprocessed_events")


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """(column names, rows) of ``sql`` run by DuckDB over the tables in ``tables_dir``."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def spark_result(df) -> tuple[list[str], list[tuple]]:
    """(column names, rows) of a Spark DataFrame."""
    return list(df.columns), [tuple(r) for r in df.collect()]


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, bytes):
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows: list[tuple]) -> list[tuple]:
    return [tuple(_norm_value(v) for v in rec) for rec in rows]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if isinstance(v, str) else (2, repr(v)) for v in row)


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff(left: tuple[list[str], list[tuple]], right: tuple[list[str], list[tuple]], rel: float = 1e-9) -> str | None:
    """None when equal as multisets, else a short description of the first difference."""
    if left[0] != right[0]:
        return f"columns differ: {left[0]} vs {right[0]}"
    a = sorted(_rows(left[1]), key=_sort_key)
    b = sorted(_rows(right[1]), key=_sort_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y, rel):
            return f"row {i} differs: {x} vs {y}"
    return None
