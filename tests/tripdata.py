"""Builder of small trips tables for tests (all values invented)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from railpulse.operators.departures import enrich_delays
from railpulse.schemas import TRIP_COLUMNS

BASE = dt.datetime(2024, 3, 4, 10, 0, 0)


def trips(spark, rows):
    """Rows of dicts with any of ts (minutes after BASE or datetime), station, line,
    delay, minutes, dest, name, direction; missing fields get defaults."""
    out = []
    for r in rows:
        ts = r.get("ts", 0)
        if not isinstance(ts, dt.datetime):
            ts = BASE + dt.timedelta(minutes=ts)
        out.append((ts, r.get("name", "Alder"), r.get("station", "ALDR"), r.get("dest_name", "Harbor"),
                    r.get("dest", "HRBR"), r.get("minutes", 5), r.get("delay", 0), "1",
                    r.get("direction", "North"), r.get("line", "RED"), 8))
    df = spark.createDataFrame(out, "ingested_at timestamp, station_name string, station_abbr string, "
                                    "destination string, destination_abbr string, minutes_to_departure int, "
                                    "delay_seconds int, platform string, direction string, line_color string, "
                                    "train_cars int")
    return enrich_delays(df).select(*TRIP_COLUMNS).withColumn("ingested_at", F.col("ingested_at"))
