"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def norm(v):
    """A sortable, rounding-tolerant form of one value."""
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (2, str(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (1, "nan")
        return (1, f"{round(float(v), 6) + 0.0:.6f}")
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.timedelta):
        return (4, str(v.total_seconds()))
    if isinstance(v, dict):
        return (5, tuple(norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return (5, tuple(norm(x) for x in v.asDict().values()))
    if isinstance(v, (list, tuple)):
        return (6, tuple(norm(x) for x in v))
    return (7, str(v))


def as_multiset(rows) -> list:
    return sorted(tuple(norm(v) for v in r) for r in rows)


def duck(data_dir: str):
    """A DuckDB connection with the three trip tables as views."""
    import duckdb

    con = duckdb.connect()
    for t in ("green_trips", "yellow_trips", "zones"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
