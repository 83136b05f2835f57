"""Row-set comparison between Spark results and DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("etd_snapshots", "bsa_snapshots", "poll_responses", "extract_lines", "trip_log", "network_trips", "line_stops")


# DuckDB result types and the Spark types they correspond to.
SPARK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
               "DATE": "date", "TIMESTAMP WITH TIME ZONE": "timestamp", "BOOLEAN": "boolean"}


def _connect(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = _connect(tables_dir).sql(sql)
    return rel.columns, rel.fetchall()


def duckdb_types(tables_dir: str, sql: str) -> list[str]:
    """The reference result's column types, as Spark type names."""
    return [SPARK_TYPES.get(str(t), str(t)) for t in _connect(tables_dir).sql(sql).types]


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:.6g}"))
        else:
            out.append((0, str(v)))
    return out


def _equal(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_rows(actual: list[tuple], expected: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets, ignoring order; empty when equal."""
    a = sorted((tuple(normalize(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(normalize(v) for v in r) for r in expected), key=_sort_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_) or not all(_equal(x, y) for x, y in zip(ra, re_)):
            problems.append(f"{ra} != {re_}")
            if len(problems) >= limit:
                break
    return problems
