"""Layered models: staging rows, classified rows, the station dimension and
the delay fact, plus the key-based upsert that keeps the fact free of
doubled polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from railpulse.functions.parsing import iso_utc_timestamp
from railpulse.operators.departures import enrich_delays, flatten_departures
from railpulse.operators.joins import measured
from railpulse.schemas import FEEDS, TRIP_COLUMNS, TRIPS

FACT_KEY = ["ingested_at", "station_abbr", "destination_abbr", "estimate_pos"]
FACT_COLUMNS = ["ingested_at", "station_abbr", "destination_abbr", "estimate_pos",
                "station_name", "line_color", "delay_seconds", "is_delayed", "delay_category"]
MERGE_COLUMNS = ["ingested_at", "station_abbr", "destination_abbr", "estimate_pos",
                 "line_color", "delay_seconds"]
MERGED_ROWS = StructType([StructField("estimate_pos", IntegerType()) if name == "estimate_pos" else TRIPS[name]
                          for name in [*MERGE_COLUMNS, "ingestion_date"]])


def departure_poll_reject_reason() -> Column:
    """Why a poll is unfit for staging: ``other_feed``, ``bad_timestamp`` or ``missing_payload``; NULL when it is fit."""
    return (F.when(~F.col("feed_type").eqNullSafe(FEEDS[0]), F.lit("other_feed"))
            .when(iso_utc_timestamp(F.col("ingested_at")).isNull(), F.lit("bad_timestamp"))
            .when(F.col("payload.root").isNull(), F.lit("missing_payload")))


def valid_departure_snapshots(snapshots: DataFrame) -> DataFrame:
    """Only the polls without a ``departure_poll_reject_reason``."""
    return snapshots.filter(departure_poll_reject_reason().isNull())


def stg_trips(snapshots: DataFrame) -> DataFrame:
    """Staging layer: valid departure polls flattened, with ``estimate_pos``."""
    return flatten_departures(valid_departure_snapshots(snapshots), keep_position=True)


def int_trip_delays(stg: DataFrame) -> DataFrame:
    """Intermediate layer: staging rows classified (16 trips columns + ``estimate_pos``)."""
    return enrich_delays(stg).select(*TRIP_COLUMNS, "estimate_pos")


def stations_with_estimates(snapshots: DataFrame) -> DataFrame:
    """One row per station element that holds at least one estimate.

    Equivalent to grouping departure rows by station, without exploding the
    estimates: only the existence of a non-empty estimate array is tested.
    """
    stations = snapshots.select("ingested_at", F.explode("payload.root.station").alias("s"))
    has_rows = F.exists(F.col("s.etd"), lambda e: F.coalesce(F.size(e.getField("estimate")) > 0,
                                                               F.lit(False)))
    return stations.filter(has_rows).select(
        iso_utc_timestamp(F.col("ingested_at")).alias("ingested_at"),
        F.col("s.name").alias("station_name"), F.col("s.abbr").alias("station_abbr"))


def dim_stations(rows: DataFrame) -> DataFrame:
    """One row per station code: latest non-NULL name, first and last sighting.

    ``rows`` needs ``station_abbr``, ``station_name`` and ``ingested_at``.
    The latest name is the one at the greatest instant, ties to the greatest
    name.  A hash aggregation first reduces the rows to one per (code, name)
    with its first and last instant; picking the latest name then runs over
    those few candidates only, not over every departure row.
    """
    per_name = (rows.filter(F.col("station_abbr").isNotNull())
                .groupBy("station_abbr", "station_name")
                .agg(F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last")))
    name = F.col("station_name")
    latest_key = F.when(name.isNotNull(), F.struct(F.col("_last"), name))
    return per_name.groupBy("station_abbr").agg(
        F.max_by(name, latest_key).alias("station_name"),
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"))


def with_current_station_name(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Replace ``station_name`` with the dimension's current name for the row's code."""
    names = measured(stations.select("station_abbr", F.col("station_name").alias("_name")))
    columns = [F.col("_name").alias("station_name") if c == "station_name" else F.col(c)
               for c in rows.columns]
    return rows.join(names, "station_abbr", "left").select(*columns)


def fact_delays(delays: DataFrame, stations: DataFrame) -> DataFrame:
    """The delay fact: classified rows keyed by poll, station, destination and position."""
    return with_current_station_name(delays, stations).select(*FACT_COLUMNS)


def merge_by_key(current: DataFrame | None, batch: DataFrame, key: list[str]) -> DataFrame:
    """Upsert ``batch`` into ``current`` by ``key`` (NULL key parts equal each other).

    Batch rows replace matching rows and new keys are inserted; exactly one
    row per key survives, with all its columns taken from one input row.
    Re-applying a batch leaves the result unchanged.
    """
    others = [c for c in batch.columns if c not in key]
    tagged = batch.select(*batch.columns, F.lit(1).alias("_src"))
    if current is not None:
        tagged = current.select(*batch.columns, F.lit(0).alias("_src")).unionByName(tagged)
    priority = F.struct(F.col("_src"), *[F.col(c) for c in others])
    payload = F.struct(*[F.col(c) for c in others])
    merged = tagged.groupBy(*key).agg(F.max_by(payload, priority).alias("_row"))
    return merged.select(*key, *[F.col("_row").getField(c).alias(c) for c in others])
