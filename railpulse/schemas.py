"""Schemas of the feeds and tables.

Snapshots are always read with an explicit nested schema: inference costs a
full extra pass over the input and silently changes types when a feed drifts.
"""

from __future__ import annotations

from pyspark.sql import types as T

ESTIMATE = T.StructType([
    T.StructField("minutes", T.StringType()),
    T.StructField("delay", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("length", T.StringType()),
])

ETD = T.StructType([
    T.StructField("destination", T.StringType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("estimate", T.ArrayType(ESTIMATE)),
])

STATION = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("abbr", T.StringType()),
    T.StructField("etd", T.ArrayType(ETD)),
])

CDATA = T.StructType([T.StructField("#cdata-section", T.StringType())])

ADVISORY = T.StructType([
    T.StructField("@id", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("description", CDATA),
    T.StructField("sms_text", CDATA),
    T.StructField("posted", T.StringType()),
    T.StructField("expires", T.StringType()),
])

ETD_SNAPSHOT = T.StructType([
    T.StructField("ingested_at", T.StringType()),
    T.StructField("feed_type", T.StringType()),
    T.StructField("payload", T.StructType([
        T.StructField("root", T.StructType([
            T.StructField("date", T.StringType()),
            T.StructField("time", T.StringType()),
            T.StructField("station", T.ArrayType(STATION)),
        ])),
    ])),
])

BSA_SNAPSHOT = T.StructType([
    T.StructField("ingested_at", T.StringType()),
    T.StructField("feed_type", T.StringType()),
    T.StructField("payload", T.StructType([
        T.StructField("root", T.StructType([
            T.StructField("date", T.StringType()),
            T.StructField("time", T.StringType()),
            T.StructField("bsa", T.ArrayType(ADVISORY)),
        ])),
    ])),
])

# Both feeds as staged JSON documents share one envelope; the corrupt-record
# column keeps documents that do not fit the schema visible for validation.
CORRUPT_RECORD = "_corrupt_record"
SNAPSHOT = T.StructType([
    T.StructField("ingested_at", T.StringType()),
    T.StructField("feed_type", T.StringType()),
    T.StructField("payload", T.StructType([
        T.StructField("root", T.StructType([
            T.StructField("date", T.StringType()),
            T.StructField("time", T.StringType()),
            T.StructField("station", T.ArrayType(STATION)),
            T.StructField("bsa", T.ArrayType(ADVISORY)),
        ])),
    ])),
    T.StructField(CORRUPT_RECORD, T.StringType()),
])

# The trips table, in load order (the CSV extract is positional).
TRIPS = T.StructType([
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("station_abbr", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("destination_abbr", T.StringType()),
    T.StructField("minutes_to_departure", T.IntegerType()),
    T.StructField("delay_seconds", T.IntegerType()),
    T.StructField("platform", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("line_color", T.StringType()),
    T.StructField("train_cars", T.IntegerType()),
    T.StructField("delay_minutes", T.DoubleType()),
    T.StructField("is_delayed", T.StringType()),
    T.StructField("delay_category", T.StringType()),
    T.StructField("ingestion_date", T.DateType()),
    T.StructField("ingestion_hour", T.IntegerType()),
])
TRIP_COLUMNS = [f.name for f in TRIPS.fields]

# The columns of a flattened departure before classification.
DEPARTURE_COLUMNS = TRIP_COLUMNS[:11]

# The dashboard's serving frame: every trips column except the poll time,
# both codes and the date.
SERVING_COLUMNS = [
    "station_name", "destination", "minutes_to_departure", "delay_seconds",
    "platform", "direction", "line_color", "train_cars", "delay_minutes",
    "is_delayed", "delay_category", "ingestion_hour",
]

POLL_RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("requested_at", T.StringType()),
    T.StructField("feed_type", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

EXTRACT_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

FEEDS = ("etd", "bsa")
