"""The live departure board: each station's departures from its latest poll.

The board is kept as rows of ``covered_departures``: one for every departure of
the latest poll that covers a station, and one without a departure where that
poll lists none.  The latter keep an older poll from coming back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.parsing import iso_utc_timestamp
from railpulse.operators.departures import select_feed, typed_departures, unnest_destinations, unnest_estimates, unnest_stations

BOARD = ["station_abbr", "ingested_at", "destination", "destination_abbr", "line_color", "direction", "platform",
         "minutes_to_departure", "delay_seconds", "estimate_pos"]


def covered_departures(snapshots: DataFrame) -> DataFrame:
    """``BOARD`` columns of every departure in the polls, and a row with only the first two for every station covered."""
    stations = unnest_stations(select_feed(snapshots, "etd")).where(
        F.col("station.abbr").isNotNull() & iso_utc_timestamp(F.col("ingested_at")).isNotNull())
    departures = typed_departures(unnest_estimates(unnest_destinations(stations))).select(*BOARD)
    covered = stations.select(F.col("station.abbr").alias("station_abbr"),
                              iso_utc_timestamp(F.col("ingested_at")).alias("ingested_at")).distinct()
    return departures.unionByName(covered, allowMissingColumns=True)


def latest_departures(rows: DataFrame) -> DataFrame:
    """The different rows of each station's latest poll; rows may come in any order and more than once."""
    latest = rows.groupBy(F.col("station_abbr").alias("station")).agg(F.max("ingested_at").alias("latest"))
    newest = (F.col("station_abbr") == F.col("station")) & (F.col("ingested_at") == F.col("latest"))
    return rows.join(latest, newest, "left_semi").distinct()


def shown(board: DataFrame) -> DataFrame:
    """The departures on the board."""
    return board.where("estimate_pos IS NOT NULL")
