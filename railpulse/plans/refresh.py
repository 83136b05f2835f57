"""The scheduled flow: stage new responses, add their trips, and remember what has been done.

Every run writes into folders of its own and writes its record last.  What a
stopped run leaves behind has no record, so no reader looks at it, and the next
run does its work again.  So retries neither lose nor double anything::

    <root>/received/run=<id>    new responses, each with its ``reject_reason`` or NULL
    <root>/quarantine/run=<id>  the rejected ones among them
    <root>/staging/run=<id>     the others in snapshot envelopes, by date and feed
    <root>/trips/run=<id>       their trips, by date
    <root>/record/run=<id>      one row of figures: the run counts once this is complete
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railpulse.functions.classify import count_delayed
from railpulse.functions.parsing import iso_utc_timestamp
from railpulse.operators.departures import departures_to_trips, select_feed
from railpulse.schemas import POLL_RESPONSE, TRIPS
from railpulse.session import use_utc
from railpulse.sources.responses import departure_reject_reason, wrap_envelopes
from railpulse.sources.sinks import read_trips, write_parquet
from railpulse.sources.snapshots import land_snapshots, read_snapshots
from railpulse.sources.workspace import folder_names, path_exists

RECORD = (StructType().add("week_start", "date").add("received", "long").add("staged", "long")
          .add("trips_added", "long").add("delayed_added", "long"))


def read_part(spark: SparkSession, root: str, part: str, schema: StructType) -> DataFrame:
    """One kind of table of all completed runs."""
    runs = [name for name in folder_names(spark, f"{root}/record") if path_exists(spark, f"{root}/record/{name}/_SUCCESS")]
    if not runs:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/{part}/{run}" for run in runs]
    return spark.read.schema(schema).option("basePath", f"{root}/{part}").parquet(*paths).select(*schema.fieldNames())


def trips_table(spark: SparkSession, root: str) -> DataFrame:
    """All trips added so far."""
    return read_part(spark, root, "trips", TRIPS)


def refresh(spark: SparkSession, responses: DataFrame, root: str, week_start: datetime.date | None = None) -> None:
    """One run: stage the responses that no earlier run has received and add their trips.

    Responses are told apart by ``response_id``.  Those that give no departures
    are quarantined with their reason, once.
    """
    use_utc(spark)
    run = f"run={uuid.uuid4().hex}"
    earlier = read_part(spark, root, "received", StructType([POLL_RESPONSE["response_id"]]))
    new = responses.join(earlier, "response_id", "left_anti").dropDuplicates(["response_id"])
    write_parquet(new.withColumn("reject_reason", departure_reject_reason(new)), f"{root}/received/{run}")
    checked = spark.read.parquet(f"{root}/received/{run}")
    write_parquet(checked.where("reject_reason IS NOT NULL"), f"{root}/quarantine/{run}")
    used = checked.where("reject_reason IS NULL")
    land_snapshots(wrap_envelopes(used), f"{root}/staging/{run}")
    trips = departures_to_trips(select_feed(read_snapshots(spark, f"{root}/staging/{run}"), "etd"))
    write_parquet(trips, f"{root}/trips/{run}", ["ingestion_date"])
    added = read_trips(spark, f"{root}/trips/{run}").agg(F.count(F.lit(1)), count_delayed(F.col("is_delayed"))).first()
    figures = [(week_start, responses.count(), used.count(), *added)]
    write_parquet(spark.createDataFrame(figures, RECORD), f"{root}/record/{run}")


def weekly_runs(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """A run for each week (Monday to Sunday) with a request, which also receives the week before once more.

    Returns the figures of all runs with the totals of the trips table after
    each.  Responses without a readable time are in no week; a last run without
    a ``week_start`` quarantines them.
    """
    week = F.date_trunc("week", iso_utc_timestamp(F.col("requested_at"))).cast("date")
    dated = responses.withColumn("week", week)
    for start in sorted(row[0] for row in dated.select("week").distinct().collect() if row[0]):
        received = dated.where(F.col("week").between(F.date_sub(F.lit(start), 7), F.lit(start))).drop("week")
        refresh(spark, received, root, start)
    refresh(spark, dated.where("week IS NULL").drop("week"), root)
    return run_figures(spark, root)


def run_figures(spark: SparkSession, root: str) -> DataFrame:
    """One row per scheduled run, with the totals of the trips table after it."""
    so_far = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)  # one row per run
    records = read_part(spark, root, "record", RECORD).where("week_start IS NOT NULL")
    return records.select("week_start", "received", "staged", "trips_added", F.sum("trips_added").over(so_far).alias("total_trips"),
                          F.sum("delayed_added").over(so_far).alias("total_delayed"))
