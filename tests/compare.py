"""Helpers to compare a job's DataFrame with the result of its reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "delay_messages", "scored_events", "delay_log_rows", "weather_archive", "calendar_days",
    "station_coords", "watch_stations", "route_stops",
]


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.date) and not isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b.date()
    if isinstance(b, dt.date) and not isinstance(b, dt.datetime) and isinstance(a, dt.datetime):
        return b == a.date()
    return a == b


def _key(row):
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, bool):
            return (1, str(v))
        if isinstance(v, (int, float)):
            return (2, f"{float(v):+.17e}")
        if isinstance(v, dt.datetime):
            return (3, v.isoformat())
        if isinstance(v, dt.date):
            return (3, dt.datetime(v.year, v.month, v.day).isoformat())
        return (4, repr(v))
    return tuple(one(v) for v in row)


def diff_rows(got: list[tuple], want: list[tuple], ordered: bool = False, rel: float = 1e-9,
              limit: int = 5) -> list[str]:
    """Differences between two row lists; empty when they match."""
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    g = got if ordered else sorted(got, key=_key)
    w = want if ordered else sorted(want, key=_key)
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"got {a} want {b}")
            if len(problems) >= limit:
                break
    return problems


def compare(df, con, sql: str, columns: list[str] | None = None, ordered: bool = False, rel: float = 1e-9):
    got = df.toPandas()
    want = con.execute(sql).df()
    cols = columns or list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    return diff_rows(rows_of(got, cols), rows_of(want, cols), ordered=ordered, rel=rel)
