"""Rows of a job's reference SQL, over stored tables."""

import duckdb

from railpulse.llm.jobs import reference_sql


def reference_rows(tables_dir, job):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [tuple(row) for row in con.sql(reference_sql(job)).fetchall()]
