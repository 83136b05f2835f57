"""Data-quality audits of the staged feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.classify import ingestion_date
from railpulse.functions.parsing import (
    feed_local_time, is_parseable_number, iso_utc_timestamp,
)
from railpulse.operators.departures import raw_estimates
from railpulse.operators.joins import measured
from railpulse.operators.sequences import day_chunk, sequence_context


def staged_snapshot_counts(*snapshot_tables: DataFrame) -> DataFrame:
    """Snapshots per UTC date (NULL when the time does not parse) and feed."""
    envelopes = None
    for table in snapshot_tables:
        part = table.select("ingested_at", "feed_type")
        envelopes = part if envelopes is None else envelopes.unionByName(part)
    date = ingestion_date(iso_utc_timestamp(F.col("ingested_at")))
    return envelopes.groupBy(date.alias("ingestion_date"), "feed_type").agg(
        F.count(F.lit(1)).alias("snapshots"))


def duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Groups of snapshots equal in every column, nested payload included.

    A 64-bit hash of each whole row is counted first (eight bytes per row
    through the shuffle); only rows whose hash repeats are then grouped on
    their full content, so hash collisions never merge different rows.
    """
    columns = snapshots.columns
    hashed = snapshots.withColumn("_h", F.xxhash64(*columns))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    candidates = hashed.join(measured(repeated.select("_h")), "_h", "left_semi")
    groups = candidates.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).filter(
        F.col("copies") > 1)
    first = F.try_element_at(F.col("payload.root.station"), F.lit(1))
    return groups.select("ingested_at", first.getField("abbr").alias("station_abbr"), "copies")


def polling_gaps(snapshots: DataFrame, max_minutes: int = 10) -> DataFrame:
    """Consecutive poll instants of a station more than ``max_minutes`` apart.

    Polls reduce to distinct (station code, instant); each instant's
    predecessor is found per UTC day and stitched across days.
    """
    polls = snapshots.select(
        iso_utc_timestamp(F.col("ingested_at")).alias("ts"),
        F.explode(F.array_distinct(F.col("payload.root.station").getField("abbr"))).alias("station_abbr"))
    points = polls.filter(F.col("station_abbr").isNotNull() & F.col("ts").isNotNull()).distinct()
    seq = sequence_context(points, ["station_abbr"], ["ts"], day_chunk(F.col("ts")), previous=["ts"])
    gaps = seq.select("station_abbr", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"))
    minutes = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(60_000_000.0)
    return (gaps.filter(F.col("gap_start").isNotNull())
            .select("station_abbr", "gap_start", "gap_end", minutes.alias("gap_minutes"))
            .filter(F.col("gap_minutes") > F.lit(float(max_minutes))))


def feed_clock_skew(snapshots: DataFrame) -> DataFrame:
    """How far each poll's feed clock lags its fetch time, in seconds."""
    fetched = iso_utc_timestamp(F.col("ingested_at"))
    feed = feed_local_time(F.col("payload.root.date"), F.col("payload.root.time"))
    rows = snapshots.select(fetched.alias("fetched_at"), feed.alias("feed_at"))
    skew = (F.unix_micros("fetched_at") - F.unix_micros("feed_at")) / F.lit(1_000_000.0)
    return rows.select("fetched_at", "feed_at", skew.alias("skew_seconds"))


def estimate_parse_failures(snapshots: DataFrame) -> DataFrame:
    """Missing and unparseable minutes, delay and length over all raw estimates.

    One global aggregation counts all nine figures in a single scan; the
    three report rows are then unpivoted from its one row.
    """
    est = raw_estimates(snapshots).select("estimate.minutes", "estimate.delay", "estimate.length")
    figures = []
    for field in ("minutes", "delay", "length"):
        c = F.col(field)
        ok = is_parseable_number(c)
        if field == "minutes":
            ok = ok | (c == F.lit("Leaving"))
        figures += [F.count_if(c.isNull()).alias(f"{field}_null"),
                    F.count_if(c.isNotNull() & ~ok).alias(f"{field}_bad")]
    totals = est.agg(F.count(F.lit(1)).alias("total"), *figures)
    return totals.select(F.expr(
        "stack(3, 'minutes', total, minutes_null, minutes_bad, "
        "'delay', total, delay_null, delay_bad, "
        "'length', total, length_null, length_bad) as (field, total, null_raw, unparseable)"))
