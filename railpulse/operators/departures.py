"""Unnesting of departure snapshots into typed, classified trip rows.

A departure snapshot nests stations, destinations (``etd``) and estimates
three arrays deep.  Unnesting uses inner ``explode`` semantics: a NULL or
empty array at any level yields no row, and a snapshot stored twice yields
its rows twice (rows are observations, never deduplicated).  The whole chain
is narrow - no shuffle - and compiles into one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.functions.classify import (
    DELAYED_AFTER, SEVERE_AFTER, delay_category, delay_minutes, ingestion_date,
    ingestion_hour, is_delayed,
)
from railpulse.functions.parsing import iso_utc_timestamp, lenient_int, parse_minutes
from railpulse.schemas import DEPARTURE_COLUMNS, TRIP_COLUMNS


def select_feed(snapshots: DataFrame, feed_type: str) -> DataFrame:
    """Keep the snapshots of one feed (``'etd'`` departures, ``'bsa'`` advisories)."""
    return snapshots.filter(F.col("feed_type") == F.lit(feed_type))


def unnest_stations(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot and station: ``ingested_at, station``."""
    return snapshots.select("ingested_at", F.explode("payload.root.station").alias("station"))


def unnest_destinations(stations: DataFrame) -> DataFrame:
    """One row per station and destination, with the station's name and code lifted."""
    return stations.select(
        "ingested_at",
        F.col("station.name").alias("station_name"),
        F.col("station.abbr").alias("station_abbr"),
        F.explode("station.etd").alias("etd"),
    )


def unnest_estimates(destinations: DataFrame) -> DataFrame:
    """One row per estimate, keeping its 0-based position in the estimate array."""
    return destinations.select(
        "ingested_at", "station_name", "station_abbr",
        F.col("etd.destination").alias("destination"),
        F.col("etd.abbreviation").alias("destination_abbr"),
        F.posexplode("etd.estimate").alias("estimate_pos", "estimate"),
    )


def raw_estimates(snapshots: DataFrame) -> DataFrame:
    """All three unnesting levels: raw estimate structs with their context."""
    return unnest_estimates(unnest_destinations(unnest_stations(snapshots)))


def typed_departures(estimates: DataFrame) -> DataFrame:
    """Type the raw estimate fields into departure columns 1-11 plus ``estimate_pos``."""
    est = F.col("estimate")
    return estimates.select(
        iso_utc_timestamp(F.col("ingested_at")).alias("ingested_at"),
        "station_name", "station_abbr", "destination", "destination_abbr",
        parse_minutes(est.getField("minutes")).alias("minutes_to_departure"),
        lenient_int(est.getField("delay")).alias("delay_seconds"),
        est.getField("platform").alias("platform"),
        est.getField("direction").alias("direction"),
        est.getField("color").alias("line_color"),
        lenient_int(est.getField("length")).alias("train_cars"),
        F.col("estimate_pos").cast("int").alias("estimate_pos"),
    )


def flatten_departures(snapshots: DataFrame, keep_position: bool = True) -> DataFrame:
    """Departure snapshots as one typed row per estimate.

    Columns are the first eleven trips columns, then ``estimate_pos`` unless
    ``keep_position`` is false.
    """
    rows = typed_departures(raw_estimates(snapshots))
    return rows if keep_position else rows.select(*DEPARTURE_COLUMNS)


def classification_columns(delay_seconds: Column, ingested_at: Column,
                           delayed_after: int = DELAYED_AFTER,
                           severe_after: int = SEVERE_AFTER) -> dict[str, Column]:
    """Trips columns 12-16 derived from the delay and the poll time."""
    return {
        "delay_minutes": delay_minutes(delay_seconds),
        "is_delayed": is_delayed(delay_seconds, delayed_after),
        "delay_category": delay_category(delay_seconds, delayed_after, severe_after),
        "ingestion_date": ingestion_date(ingested_at),
        "ingestion_hour": ingestion_hour(ingested_at),
    }


def enrich_delays(departures: DataFrame, delayed_after: int = DELAYED_AFTER,
                  severe_after: int = SEVERE_AFTER) -> DataFrame:
    """Add the classification columns, giving rows of the trips table."""
    return departures.withColumns(classification_columns(
        F.col("delay_seconds"), F.col("ingested_at"), delayed_after, severe_after))


def departures_to_trips(snapshots: DataFrame, keep_position: bool = False) -> DataFrame:
    """Departure snapshots straight to trips rows (16 columns, then ``estimate_pos``)."""
    trips = enrich_delays(flatten_departures(snapshots, keep_position=True))
    columns = TRIP_COLUMNS + (["estimate_pos"] if keep_position else [])
    return trips.select(*columns)


def select_station(trips: DataFrame, station: str = "all") -> DataFrame:
    """Trips of one origin station code, or every trip for ``'all'``."""
    if station == "all":
        return trips
    return trips.filter(F.col("station_abbr") == F.lit(station))


def delayed_only(trips: DataFrame) -> DataFrame:
    """Rows flagged as delayed."""
    return trips.filter(F.col("is_delayed") == F.lit("Yes"))
