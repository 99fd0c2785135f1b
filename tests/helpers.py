"""Comparison helpers for tests: rows as sorted, normalised tuples."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["signals", "device_repairs", "events", "loans", "loan_changes", "incidents", "fire_calls", "taxi_trips", "payment_types", "flights",
          "emissions", "countries", "students", "weather_days"]


def norm(v):
    if isinstance(v, float):
        # The small shift keeps values that lie exactly between two steps from being rounded either way.
        return None if math.isnan(v) else round(v + 1e-9, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=_key)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
