"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import duckdb

from railpulse.plans import queries
from railpulse.plans.reference_sql import exact_sql
from tests.compare import duckdb_rows


def _delays_by_line(tables_dir):
    con = duckdb.connect()
    rows = con.sql(
        f"SELECT line_color, list(delay_seconds ORDER BY delay_seconds) FROM "
        f"read_parquet('{tables_dir}/trip_log.parquet') WHERE line_color IS NOT NULL "
        f"AND delay_seconds IS NOT NULL GROUP BY line_color").fetchall()
    return dict(rows)


def test_percentiles_within_one_percent_of_rank(spark, tables_mid):
    result = {r.line_color: r for r in queries.line_delay_percentiles(spark, tables_mid).collect()}
    delays = _delays_by_line(tables_mid)
    assert set(result) == set(delays)
    for line, values in delays.items():
        n = len(values)
        row = result[line]
        assert row.observations == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in values
            at_most = sum(1 for v in values if v <= got)
            below = sum(1 for v in values if v < got)
            assert at_most >= (q - 0.01) * n
            assert below <= (q + 0.01) * n


def test_exact_percentile_sql_agrees_on_counts(spark, tables_mid):
    _, exact = duckdb_rows(tables_mid, exact_sql("line_delay_percentiles"))
    approx = {r.line_color: r for r in queries.line_delay_percentiles(spark, tables_mid).collect()}
    for line, n, *_ in exact:
        assert approx[line].observations == n
