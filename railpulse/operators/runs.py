"""Linking observations into train runs, and figures per train.

The feeds carry no train identifier, and a train is listed at many stations
and in many polls.  Its timetable identifies it all the same: the expected
departure, less the delay and less the timetabled minutes from the first stop
to the station, is the time at which the train was due to start.  That time is
the same, to about a minute, wherever and whenever the train is seen, while
the trains of a route are due many minutes apart.  A run is therefore a route's
observations whose starts follow each other without a larger break.

``stops`` lists the stops of every route in travel order (``line_color,
direction, destination_abbr, station_abbr, stop_no, minutes_from_start``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.classify import DELAYED_AFTER

ROUTE = ["line_color", "direction", "destination_abbr"]
RUN = [*ROUTE, "start_at"]
SECOND, MINUTE = 1_000_000, 60_000_000


def departure(ingested_at: Column, minutes: Column) -> Column:
    """The announced departure in microseconds."""
    return F.unix_micros(ingested_at) + minutes.cast("bigint") * F.lit(MINUTE)


def linked_observations(trips: DataFrame, stops: DataFrame, break_minutes: int = 5) -> DataFrame:
    """The observations of trains with their run (``ROUTE`` and its ``start_at``), ``stop_no`` and ``departs`` (microseconds).

    Rows whose route and station are no stop of the timetable, or that lack
    minutes to departure or a delay, belong to no run.  A start more than
    ``break_minutes`` (1 or more) after the one before it begins a new run.
    Repeated rows stay.
    """
    known = trips.where("minutes_to_departure IS NOT NULL AND delay_seconds IS NOT NULL")
    departs = departure(F.col("ingested_at"), F.col("minutes_to_departure"))
    start = F.col("departs") - F.col("delay_seconds").cast("bigint") * SECOND - F.col("minutes_from_start").cast("bigint") * MINUTE
    placed = known.join(stops, [*ROUTE, "station_abbr"]).withColumn("departs", departs).withColumn("start", start).withColumn(
        "minute", F.floor(F.col("start") / F.lit(MINUTE))).drop("minutes_from_start")

    # Starts within one minute belong together, so breaks are sought between minutes: one row per route and
    # minute in which a start falls, as many as the timetable has, whatever the number of polls.
    in_order = Window.partitionBy(*ROUTE).orderBy("minute")
    follows = F.col("first") - F.lag("last").over(in_order) <= break_minutes * MINUTE
    minutes = (placed.groupBy(*ROUTE, "minute").agg(F.min("start").alias("first"), F.max("start").alias("last"))
               .withColumn("begins", F.when(~F.coalesce(follows, F.lit(False)), F.col("first")))
               .select(*ROUTE, "minute", F.timestamp_micros(F.last("begins", ignorenulls=True).over(in_order)).alias("start_at")))
    return placed.join(minutes, [*ROUTE, "minute"]).drop("minute", "start")


def train_runs(linked: DataFrame) -> DataFrame:
    """One row per run: how often, where and when the train was seen, and its largest delay."""
    per_stop = linked.groupBy(*RUN, "station_abbr").agg(
        F.count(F.lit(1)).alias("n"), F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"),
        F.max("delay_seconds").alias("delay"))
    return per_stop.groupBy(*RUN).agg(
        F.sum("n").alias("observations"), F.count(F.lit(1)).alias("stations"), F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"), F.max("delay").alias("max_delay"))


def trains_per_line(runs: DataFrame) -> DataFrame:
    """Per line: linked runs (trains) against raw observations."""
    return runs.groupBy("line_color").agg(
        F.count(F.lit(1)).alias("trains"), F.sum("observations").alias("observations"),
        F.count_if(F.col("max_delay") > DELAYED_AFTER).alias("delayed_trains"))


def sighting() -> Column:
    """An observation as a value; the greatest of a train at a station is its last sighting there."""
    return F.struct("ingested_at", (-F.col("minutes_to_departure")).alias("minus_minutes"), "delay_seconds", "departs")


def station_departures(linked: DataFrame, within_minutes: int = 5) -> DataFrame:
    """One row per train and station it has left: the last sighting's ``departs`` and ``delay_seconds``.

    A train has left if it was last seen at most ``within_minutes`` before its departure.
    """
    last = linked.groupBy(*RUN, "station_abbr", "stop_no").agg(F.max(sighting()).alias("last"))
    return (last.where(F.col("last.minus_minutes") >= -within_minutes)
            .select(*RUN, "station_abbr", "stop_no", "last.departs", "last.delay_seconds"))


def service_gaps(trips: DataFrame, stops: DataFrame, within_minutes: int = 5) -> DataFrame:
    """Per route and station: departures, and the mean and longest minutes between consecutive ones."""
    key = [*ROUTE, "station_abbr"]
    # one row per train and station, so a window holds a route's trains and not their observations
    previous = F.lag("departs").over(Window.partitionBy(*key).orderBy("departs"))
    departures = station_departures(linked_observations(trips, stops), within_minutes)
    gaps = departures.withColumn("gap", (F.col("departs") - previous) / F.lit(MINUTE))
    return gaps.groupBy(*key).agg(F.count(F.lit(1)).alias("trains"), F.avg("gap").alias("avg_gap"),
                                  F.max("gap").alias("max_gap"))


def segment_delays(trips: DataFrame, stops: DataFrame, within_minutes: int = 5) -> DataFrame:
    """Per pair of consecutive stops: the trains that left both, and the mean seconds of delay gained between them."""
    travel = Window.partitionBy(*RUN).orderBy("stop_no")
    here = F.struct("stop_no", "station_abbr", "delay_seconds")
    pairs = station_departures(linked_observations(trips, stops), within_minutes).withColumn(
        "next", F.lead(here).over(travel)).where("next.stop_no = stop_no + 1")
    return pairs.groupBy(*ROUTE, F.col("station_abbr").alias("from_station"),
                         F.col("next.station_abbr").alias("to_station")).agg(
        F.count(F.lit(1)).alias("trains"), F.avg(F.col("next.delay_seconds") - F.col("delay_seconds")).alias("avg_gained"))


def departure_estimate_accuracy(trips: DataFrame, stops: DataFrame, within_minutes: int = 5) -> DataFrame:
    """Per line and minutes ahead: announced departures against the last sighting's, and trains missed by them.

    ``missed`` counts announcements whose train left more than a minute before the announced time.
    """
    last = F.max(sighting()).over(Window.partitionBy(*RUN, "station_abbr"))
    early = (F.col("departs") - F.col("last.departs")) / F.lit(MINUTE)
    estimates = linked_observations(trips, stops).withColumn("last", last).where(
        (F.col("last.minus_minutes") >= -within_minutes) & (F.col("ingested_at") < F.col("last.ingested_at")))
    return estimates.groupBy("line_color", F.col("minutes_to_departure").alias("minutes_ahead")).agg(
        F.count(F.lit(1)).alias("estimates"), F.avg(F.abs(early)).alias("avg_error"),
        F.count_if(early > 1).alias("missed"))


def connections(trips: DataFrame, stops: DataFrame, change_minutes: int = 2, within_minutes: int = 5) -> DataFrame:
    """Per station, train line and direction, and line and direction changed to: connections, missed ones and the mean wait.

    Riders change from every train to each direction of every other line.  Their
    connection is the train planned first at least ``change_minutes`` after
    their own was planned; it is missed if it left before their own did.
    ``avg_wait`` is the mean of minutes from their own train's departure to the
    next one that they can take.

    Both are found by laying the trains of all lines at a station in one order,
    by plan or by departure, and looking ahead for the next of each other line:
    no train is paired with every other.  Each order is summed up by itself, so
    no rider has to be looked up again in the other one.
    """
    left = station_departures(linked_observations(trips, stops), within_minutes).select(
        "station_abbr", F.col("line_color").alias("from_line"), F.col("direction").alias("from_direction"), "departs",
        (F.col("departs") - F.col("delay_seconds").cast("bigint") * SECOND).alias("planned"))
    # no more rows than the timetable has stops, however long the history: small enough for every task
    services = F.broadcast(left.groupBy("station_abbr", F.col("from_line").alias("to_line"), F.col("from_direction").alias(
        "to_direction")).agg(F.max("planned").alias("last_planned")))
    # every train once for each service that its riders still find a connection to, and once as a train of its own
    # service; only the latter has the time at which it ``leaves``
    other_line = F.col("from_line") != F.col("to_line")
    earliest = F.col("planned") + F.when(other_line, change_minutes * MINUTE).otherwise(0)
    rows = left.join(services, "station_abbr").withColumn("planned", earliest).where(
        F.when(other_line, F.col("planned") <= F.col("last_planned")).otherwise(F.col("from_direction") == F.col("to_direction"))
    ).withColumn("leaves", F.when(~other_line, F.col("departs")))

    change = ["station_abbr", "from_line", "from_direction", "to_line", "to_direction"]

    def ahead(moment: str, *figures: Column) -> DataFrame:
        """``figures`` per change; ``found`` is when the first train of the service at or after the riders' moment left."""
        # latest first: what comes later is then what went before, and each row adds to it in one step
        later = Window.partitionBy("station_abbr", "to_line", "to_direction").orderBy(
            F.desc(moment), F.desc("leaves")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (rows.withColumn("found", F.last("leaves", ignorenulls=True).over(later)).where("leaves IS NULL")
                .groupBy(*change).agg(*figures))

    connected = ahead("planned", F.count(F.lit(1)).alias("connections"), F.count_if(F.col("found") < F.col("departs")).alias("missed"))
    waits = ahead("departs", F.avg((F.col("found") - F.col("departs")) / F.lit(MINUTE)).alias("avg_wait"))
    return connected.join(waits, change)
