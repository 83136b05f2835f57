"""Reference SQL for the queries whose result SQL can state.

Each ``sql/<query>.sql`` file computes the same result as the query of that
name, in DuckDB SQL over views named after the stored tables.  The tests run
both and compare them row for row.  Files named ``exact_<query>.sql`` hold the
exact values an approximate query estimates; tests compare those within the
query's error bound instead.  Files named ``facts_<query>.sql`` state the
fixed columns of a query whose other columns are free text.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, for every query that has one."""
    return {name: text for name, text in _sql_files().items()
            if not name.startswith(("exact_", "facts_"))}


def exact_sql(query: str) -> str:
    """The exact values behind an approximate query."""
    return _sql_files()[f"exact_{query}"]


def facts_sql(query: str) -> str:
    """The fixed columns of a query that also returns free text."""
    return _sql_files()[f"facts_{query}"]


def _sql_files() -> dict[str, str]:
    folder = resources.files("railpulse.plans") / "sql"
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
