"""Batch jobs: each reads its input, writes its tables and returns its result.

Every job writes under an output folder given by the caller and reads its
own writes back, so downstream steps work from the stored tables and the
lineage of a long job is cut at each written table.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.classify import ingestion_date
from railpulse.operators import metrics
from railpulse.operators.advisories import ADVISORY_COLUMNS
from railpulse.operators.caching import keep, releasing
from railpulse.operators.departures import departures_to_trips, select_feed
from railpulse.operators.models import (
    FACT_KEY, MERGE_COLUMNS, MERGED_ROWS, dim_stations, int_trip_delays, merge_by_key, stg_trips,
    departure_poll_reject_reason, with_current_station_name,
)
from railpulse.operators.rollups import DATASETS, FIGURES, daily_figures
from railpulse.operators.runs import linked_observations, train_runs
from railpulse.schemas import SERVING_COLUMNS, TRIP_COLUMNS, TRIPS
from railpulse.session import use_utc
from railpulse.sources.dated import read_dates, replace_dates
from railpulse.sources.extract import data_lines, export_csv, load_csv, parse_lines, read_export
from railpulse.sources.responses import departure_reject_reason, validate_responses, wrap_envelopes
from railpulse.sources.sinks import (
    latest_version, read_trips, replace_table, version_path, write_parquet,
)
from railpulse.sources.snapshots import land_snapshots, read_snapshots


@dataclass
class DepartureJobResult:
    trips: DataFrame
    summary: DataFrame
    trips_path: str
    summary_path: str
    extract_path: str


@releasing
def departure_delay_job(spark: SparkSession, snapshots: DataFrame, out_dir: str) -> DepartureJobResult:
    """Flatten departure polls into classified trips, write them by date, report per line.

    Writes the trips table (partitioned by ``ingestion_date``), the per-line
    summary computed over the written rows, and a CSV extract with a header.
    Empty input gives empty typed tables.
    """
    use_utc(spark)
    trips_path = os.path.join(out_dir, "trips")
    summary_path = os.path.join(out_dir, "line_summary")
    extract_path = os.path.join(out_dir, "extract")
    trips = departures_to_trips(select_feed(snapshots, "etd"))
    write_parquet(trips, trips_path, ["ingestion_date"])
    written = read_trips(spark, trips_path)
    write_parquet(metrics.line_delay_summary(written), summary_path)
    export_csv(written, extract_path)
    return DepartureJobResult(written, spark.read.parquet(summary_path), trips_path,
                              summary_path, extract_path)


@releasing
def responses_to_trips_job(spark: SparkSession, responses: DataFrame, out_dir: str) -> DepartureJobResult:
    """Stage departure responses as files and make the trips table from the files.

    Responses that cannot be used go to ``quarantine`` with their reason, the
    others in snapshot envelopes to ``staging`` by date and feed.  All later
    steps read the staged files, as a job on another machine would.
    """
    use_utc(spark)
    staging = os.path.join(out_dir, "staging")
    checked = responses.withColumn("reject_reason", departure_reject_reason(responses))
    write_parquet(checked.filter(F.col("reject_reason").isNotNull()), os.path.join(out_dir, "quarantine"))
    used = checked.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    land_snapshots(wrap_envelopes(used), staging)
    return departure_delay_job(spark, read_snapshots(spark, staging), out_dir)


@dataclass
class WarehouseLoadResult:
    table: DataFrame
    rejects: DataFrame
    loaded_rows: int
    top_delayed: DataFrame


@releasing
def warehouse_load_job(spark: SparkSession, extract: DataFrame, table_path: str,
                       out_dir: str) -> WarehouseLoadResult:
    """Load extract lines into the trips table, quarantining the lines it refuses.

    The parsed input is staged in full before the table is replaced, so an
    unreadable input leaves the previous table intact.  Reports the loaded
    row count and the five worst delayed rows.
    """
    use_utc(spark)
    parsed = parse_lines(data_lines(extract)).persist(StorageLevel.MEMORY_AND_DISK)
    rejects_path = os.path.join(out_dir, "quarantine")
    write_parquet(parsed.filter(F.col("reason").isNotNull())
                  .select("file_name", "line_no", "line", "reason"), rejects_path)
    rows = parsed.filter(F.col("reason").isNull()).select(*TRIP_COLUMNS)
    table = replace_table(spark, rows, table_path)
    parsed.unpersist()
    loaded = table.count()
    return WarehouseLoadResult(table, spark.read.parquet(rejects_path), loaded,
                               metrics.top_delayed_trains(table, 5))


def warehouse_load_files(spark: SparkSession, extract_path: str, table_path: str,
                         out_dir: str) -> WarehouseLoadResult:
    """``warehouse_load_job`` over CSV extract files (every file under the path)."""
    use_utc(spark)
    rows, rejects = load_csv(spark, extract_path)
    rejects_path = os.path.join(out_dir, "quarantine")
    write_parquet(rejects, rejects_path)
    table = replace_table(spark, rows, table_path)
    return WarehouseLoadResult(table, spark.read.parquet(rejects_path), table.count(),
                               metrics.top_delayed_trains(table, 5))


def ingest_responses_job(spark: SparkSession, responses: DataFrame, staging_dir: str) -> DataFrame:
    """Stage kept responses as envelopes, appended by date and feed; returns the envelopes."""
    use_utc(spark)
    envelopes = wrap_envelopes(responses)
    land_snapshots(envelopes, staging_dir)
    return envelopes


@dataclass
class CheckedResponses:
    valid: DataFrame
    quarantine: DataFrame


@releasing
def validate_snapshots_job(spark: SparkSession, responses: DataFrame, out_dir: str) -> CheckedResponses:
    """Write rejected responses with their ``reject_reason`` to ``quarantine`` and the others, unchanged, to ``valid``."""
    use_utc(spark)
    checked = keep(validate_responses(responses))  # bodies are parsed once for both tables
    valid, quarantine = os.path.join(out_dir, "valid"), os.path.join(out_dir, "quarantine")
    write_parquet(checked.where("reject_reason IS NULL").drop("reject_reason"), valid)
    write_parquet(checked.where("reject_reason IS NOT NULL"), quarantine)
    return CheckedResponses(spark.read.schema(responses.schema).parquet(valid),
                            spark.read.schema(checked.schema).parquet(quarantine))


@dataclass
class LayeredModels:
    fact: DataFrame
    paths: dict


@releasing
def layered_models_build(spark: SparkSession, snapshots: DataFrame, out_dir: str) -> LayeredModels:
    """Build staging, intermediate, station-dimension and fact tables from departure polls.

    Invalid polls go to a quarantine table with their reason; each layer is written and read
    back before the next is built from it.
    """
    use_utc(spark)
    paths = {name: os.path.join(out_dir, name) for name in
             ("quarantine", "stg_trips", "int_trip_delays", "dim_stations", "fact_delays")}
    rejected = snapshots.withColumn("reject_reason", departure_poll_reject_reason()).where("reject_reason IS NOT NULL")
    write_parquet(rejected, paths["quarantine"])
    write_parquet(stg_trips(snapshots), paths["stg_trips"])
    stg = spark.read.schema(stg_trips(snapshots).schema).parquet(paths["stg_trips"])
    write_parquet(int_trip_delays(stg), paths["int_trip_delays"], ["ingestion_date"])
    delays = spark.read.schema(int_trip_delays(stg).schema).parquet(paths["int_trip_delays"]).select(*TRIP_COLUMNS, "estimate_pos")
    write_parquet(dim_stations(delays), paths["dim_stations"])
    stations = spark.read.schema(dim_stations(delays).schema).parquet(paths["dim_stations"])
    current = with_current_station_name(delays, stations)
    write_parquet(current, paths["fact_delays"], ["ingestion_date"])
    fact = spark.read.schema(current.schema).parquet(paths["fact_delays"]).select(*TRIP_COLUMNS, "estimate_pos")
    return LayeredModels(fact, paths)


@releasing
def merge_into_fact(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Upsert one batch of fact rows into the fact table by key.

    Only the dates that the batch touches are read, merged and written anew; a
    key's date follows from its poll time, so a key never spans dates.
    """
    batch = keep(batch.select(*MERGE_COLUMNS).withColumn("ingestion_date", ingestion_date(F.col("ingested_at"))))
    # One row per touched date: bounded by the dates a batch spans.
    dates = [row[0] for row in batch.select("ingestion_date").distinct().collect()]
    touched = F.col("ingestion_date").isin([date for date in dates if date is not None])
    if None in dates:
        touched = touched | F.col("ingestion_date").isNull()
    current = read_dates(spark, table_path, batch.schema).where(touched)
    replace_dates(merge_by_key(current, batch, FACT_KEY), table_path)


def fact_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The fact rows merged so far, with their ``ingestion_date``."""
    return read_dates(spark, table_path, MERGED_ROWS)


def reprocess_dates(spark: SparkSession, snapshots: DataFrame, table_path: str, dates: Sequence[str]) -> DataFrame:
    """Rebuild the given UTC dates of the trips table from staged departure polls; returns the whole table.

    A date for which the polls give no row keeps its old rows, and all other
    dates keep their files.  A second run changes nothing.
    """
    use_utc(spark)
    days = [datetime.date.fromisoformat(date) for date in dates]
    replace_dates(departures_to_trips(select_feed(snapshots, "etd")).where(F.col("ingestion_date").isin(days)), table_path)
    return read_dates(spark, table_path, TRIPS)


def link_train_runs(spark: SparkSession, trips: DataFrame, stops: DataFrame, out_dir: str) -> DataFrame:
    """Write every observation with the run it belongs to, by date, and return one row per run."""
    use_utc(spark)
    path, linked = os.path.join(out_dir, "observations"), linked_observations(trips, stops)
    write_parquet(linked, path, ["ingestion_date"])
    return train_runs(spark.read.schema(linked.schema).parquet(path))


def add_daily_figures(spark: SparkSession, trips: DataFrame, table_path: str) -> DataFrame:
    """Store the dashboard figures of the trips' dates, replacing those dates; returns the figures of all dates."""
    use_utc(spark)
    replace_dates(daily_figures(trips), table_path)
    return read_dates(spark, table_path, FIGURES)


def write_rollup_datasets(figures: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the dashboard's datasets from stored figures alone; returns their paths."""
    paths = {name: os.path.join(out_dir, name) for name in DATASETS}
    for name, build in DATASETS.items():
        write_parquet(build(figures), paths[name])
    return paths


@releasing
def merge_advisory_batch(spark: SparkSession, listings: DataFrame, table_root: str) -> int:
    """Merge one batch of advisory listings into the versioned advisory table.

    The table keeps one row per notice with its latest version, first and
    last sighting and the set of distinct versions seen; merging is
    commutative and idempotent (max, min and set union), so re-applying a
    batch changes nothing.  Each merge writes a new ``v=<n>`` folder and
    returns its number.
    """
    version = F.struct(*[F.col(c) for c in ADVISORY_COLUMNS[1:]])
    keys = F.struct("description", "sms_text", "posted")
    batch = (listings.filter(F.col("advisory_id").isNotNull()).groupBy("advisory_id").agg(
        F.max_by(version, F.struct("ingested_at", "description")).alias("_v"),
        F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen"),
        F.collect_set(keys).alias("_version_keys"))
        .select("advisory_id", "_v.*", "first_seen", "last_seen", "_version_keys"))
    current_v = latest_version(spark, table_root)
    rows = batch
    if current_v is not None:
        rows = spark.read.parquet(version_path(table_root, current_v)).select(*batch.columns) \
            .unionByName(batch)
    latest = F.struct(*[F.col(c) for c in ADVISORY_COLUMNS[1:]])
    merged = rows.groupBy("advisory_id").agg(
        F.max_by(latest, F.struct("last_seen", "description")).alias("_v"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.array_distinct(F.flatten(F.collect_list("_version_keys"))).alias("_version_keys"))
    new_v = 0 if current_v is None else current_v + 1
    write_parquet(merged.select("advisory_id", "_v.*", "first_seen", "last_seen", "_version_keys"),
                  version_path(table_root, new_v))
    return new_v


def advisory_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current advisory table, with ``versions`` counted from the version set."""
    v = latest_version(spark, table_root)
    table = spark.read.parquet(version_path(table_root, v))
    return table.select(*ADVISORY_COLUMNS, "first_seen", "last_seen",
                        F.size("_version_keys").cast("bigint").alias("versions"))


@dataclass
class DashboardRefresh:
    manifest: DataFrame
    datasets: dict


DASHBOARD_DATASETS = {
    "system_kpis": metrics.system_kpis,
    "line_stats": metrics.line_stats,
    "category_counts": metrics.category_counts,
    "category_share": metrics.category_share,
    "top_delayed_stations": metrics.top_delayed_stations,
    "line_direction_delay": metrics.line_direction_delay,
    "delayed_board": metrics.delayed_board,
}


@releasing
def dashboard_refresh(spark: SparkSession, trips: DataFrame, out_dir: str) -> DashboardRefresh:
    """Recompute every dashboard dataset from one cached serving projection.

    The trips table is scanned once for the columns the datasets need; each
    dataset is written as its own table and listed in the returned manifest
    (dataset, rows, path).
    """
    use_utc(spark)
    needed = sorted(set(SERVING_COLUMNS) | {"line_color", "direction"})
    serving = trips.select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
    entries, datasets = [], {}
    for name, build in DASHBOARD_DATASETS.items():
        path = os.path.join(out_dir, name)
        write_parquet(build(serving), path)
        datasets[name] = spark.read.parquet(path)
        entries.append((name, datasets[name].count(), path))
    serving.unpersist()
    manifest = spark.createDataFrame(entries, "dataset string, rows bigint, path string")
    return DashboardRefresh(manifest, datasets)


@releasing
def export_trips_csv(spark: SparkSession, trips: DataFrame, out_dir: str) -> DataFrame:
    """Export trips as gzip-compressed CSV parts with a header; returns the extract read back."""
    use_utc(spark)
    path = os.path.join(out_dir, "extract")
    export_csv(trips, path, compression="gzip")
    return read_export(spark, path)
