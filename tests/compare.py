"""Comparison of a Spark result with a DuckDB result as bags of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import Counter

import duckdb

PROJECT_TABLES = ("landed_pages", "stored_readings", "job_ledger", "run_requests",
                  "run_outcomes", "staged_csv")


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with the project tables of ``folder`` as views.

    Spill files go to a fresh folder under the system temp folder, capped, so
    that a runaway query fails instead of filling the disk.
    """
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"SET temp_directory = '{tempfile.mkdtemp(prefix='airlake-duck-')}'")
    con.execute("SET max_temp_directory_size = '2GB'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_value(v) for v in row) for row in rows]


def spark_rows(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalise(con.execute(sql).fetchall())


def bag_diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """Empty when equal as bags; else a short description of the difference."""
    a, b = Counter(map(repr, left)), Counter(map(repr, right))
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"{len(left)} vs {len(right)} rows; only in first: {only_a}; "
            f"only in second: {only_b}")
