"""Readers of the stored input tables.

Each table is one Parquet dataset named ``<name>.parquet`` in a tables
folder.  Snapshot tables are read with their explicit nested schema, which
lets the scan prune unused nested fields.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from railpulse import schemas

ETD_SNAPSHOTS = "etd_snapshots"
BSA_SNAPSHOTS = "bsa_snapshots"
POLL_RESPONSES = "poll_responses"
EXTRACT_LINES = "extract_lines"
TRIP_LOG = "trip_log"
NETWORK_TRIPS = "network_trips"
LINE_STOPS = "line_stops"

_SCHEMAS = {
    ETD_SNAPSHOTS: schemas.ETD_SNAPSHOT,
    BSA_SNAPSHOTS: schemas.BSA_SNAPSHOT,
    POLL_RESPONSES: schemas.POLL_RESPONSE,
    EXTRACT_LINES: schemas.EXTRACT_LINE,
    TRIP_LOG: schemas.TRIPS,
    NETWORK_TRIPS: schemas.TRIPS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table, with its declared schema when the package knows it."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def trip_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIP_LOG)


def etd_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ETD_SNAPSHOTS)


def bsa_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BSA_SNAPSHOTS)


def poll_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POLL_RESPONSES)


def extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXTRACT_LINES)


def network_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, NETWORK_TRIPS)


def line_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINE_STOPS)
