"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railpulse.sources.workspace import new_run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once and read back: its lineage ends at files that outlive any executor."""
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
