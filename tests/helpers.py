"""Comparison helpers: run reference SQL in DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["vehicle_sales", "option_costs", "cost_revisions", "feed_lines", "vehicle_lines"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    """Rows of ``sql`` in DuckDB, with the dataset's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return _rows(con.execute(sql).fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def _rows(records):
    out = []
    for r in records:
        out.append(tuple(_norm(x) for x in r))
    return out


def spark_rows(df) -> list[tuple]:
    return _rows([tuple(r) for r in df.collect()])


def pandas_rows(pdf: pd.DataFrame) -> list[tuple]:
    recs = []
    for r in pdf.itertuples(index=False, name=None):
        recs.append(tuple(None if (not isinstance(x, (list, str)) and pd.isna(x)) else x for x in r))
    return _rows(recs)


def _key(row):
    return tuple((0, "") if x is None else (1, str(type(x).__name__), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], rel=1e-9, abs_=1e-6):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"width {len(a)} != {len(b)}"
        for x, y in zip(a, b):
            assert _close(x, y, rel, abs_), f"row {i}: {a} != {b}"


def assert_matches_sql(df, sql: str, folder: str, rel=1e-9, abs_=1e-6):
    assert_same_rows(spark_rows(df), duckdb_rows(sql, folder), rel, abs_)
