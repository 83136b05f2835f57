"""Table writers.

Plain Parquet folders have no atomic overwrite, so a table that is replaced
keeps numbered versions: new content goes to a folder of its own and counts from
the moment it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.schemas import TRIPS
from railpulse.sources.workspace import folder_names, path_exists


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> None:
    """Write Parquet; partitioned writes are rebalanced on the partition columns first.

    Without a shuffle every task would write a file into every partition
    folder it holds rows for (tasks x folders small files).  The rebalance
    hint lets adaptive execution group each folder's rows into a few
    evenly sized tasks, splitting a folder that is too large for one.
    """
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Write ``rows`` as the next version of the table at ``root`` and return them read back.

    Rows are written once, and an input that fails to read leaves the current
    version as it is.
    """
    path = version_path(root, max(versions(spark, root), default=-1) + 1)
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def replace_catalog_table(spark: SparkSession, rows: DataFrame, name: str, root: str) -> DataFrame:
    """``replace_table`` at ``root`` for catalog table ``name`` (``database.table``), which then points to the new version.

    Creates the database and the table if missing.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    replace_table(spark, rows, root)
    location = version_path(root, max(versions(spark, root)))
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet", schema=rows.schema)
    return spark.table(name)


def write_clustered(trips: DataFrame, path: str) -> None:
    """Write trips partitioned by date and sorted by line, station and time.

    Range partitioning on (date, line, station) gives each task a contiguous
    key range, so every date folder holds few files whose row groups carry
    narrow min/max statistics on line and station for data skipping.
    """
    keys = ["ingestion_date", "line_color", "station_abbr"]
    (trips.repartitionByRange(*keys)
     .sortWithinPartitions(*keys, "ingested_at")
     .write.mode("errorifexists").partitionBy("ingestion_date").parquet(path))


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read a written trips table back in trips column order."""
    return spark.read.schema(TRIPS).parquet(path).select(*TRIPS.fieldNames())


def versions(spark: SparkSession, root: str) -> list[int]:
    """The numbers of the ``v=<n>`` folders under ``root`` that hold a completed write."""
    return [int(name[2:]) for name in folder_names(spark, root)
            if name.startswith("v=") and path_exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS")]


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The highest complete version under ``root`` (``n < below``), or None."""
    return max((n for n in versions(spark, root) if below is None or n < below), default=None)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"
