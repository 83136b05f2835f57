"""Joins against derived tables that may be small."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railpulse.operators.caching import keep


def measured(side: DataFrame) -> DataFrame:
    """Cache ``side`` in full, so that the planner knows its size in bytes.

    Spark then broadcasts it below ``spark.sql.autoBroadcastJoinThreshold`` and
    shuffles above; the side is computed once either way.
    """
    side = keep(side)
    side.count()
    return side
