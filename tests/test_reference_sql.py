"""Every query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from railpulse.plans import queries
from railpulse.plans.reference_sql import reference_sql
from tests.compare import diff_rows, duckdb_rows, duckdb_types

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, tables_mid, name):
    df = getattr(queries, name)(spark, tables_mid)
    columns, expected = duckdb_rows(tables_mid, SQL[name])
    assert df.columns == columns
    assert [t for _, t in df.dtypes] == duckdb_types(tables_mid, SQL[name])
    problems = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql_on_odd_rows(spark, tables_odd, name):
    df = getattr(queries, name)(spark, tables_odd)
    columns, expected = duckdb_rows(tables_odd, SQL[name])
    assert df.columns == columns
    problems = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, "\n".join(problems)
