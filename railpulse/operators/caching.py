"""Intermediate caches that are released when the work that needed them is done.

Some operators persist an intermediate result because two branches of one
plan read it (a measured broadcast side, a windowed chunk table, a sorted
table and its per-partition counts).  The DataFrame they return is lazy, so
the operator itself cannot tell when the cache is no longer needed.

``keep`` persists a DataFrame and records it in every open ``released()``
scope of the current thread; leaving the scope unpersists what was recorded.
Jobs run inside a scope (``@releasing``), and callers running a query in a
long-lived session can open one around their action::

    with released():
        queries.trips_by_delay(spark, tables_dir).write.parquet(out)

Outside any scope ``keep`` simply persists, and the cache lives as long as
the caller keeps it.
"""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

_scopes = threading.local()


def _open_scopes() -> list[list[DataFrame]]:
    if not hasattr(_scopes, "stack"):
        _scopes.stack = []
    return _scopes.stack


def keep(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Persist ``df`` at ``level`` and record it in the open scopes."""
    cached = df.persist(level)
    for scope in _open_scopes():
        scope.append(cached)
    return cached


@contextmanager
def released() -> Iterator[None]:
    """Unpersist, on exit, every DataFrame kept while the block ran."""
    scope: list[DataFrame] = []
    stack = _open_scopes()
    stack.append(scope)
    try:
        yield
    finally:
        stack.remove(scope)
        for cached in scope:
            cached.unpersist()


def releasing(job: Callable) -> Callable:
    """Run ``job`` inside a ``released()`` scope."""
    @functools.wraps(job)
    def run(*args, **kwargs):
        with released():
            return job(*args, **kwargs)
    return run
