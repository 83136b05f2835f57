"""Streaming jobs over staged feeds and the trips table.

Each job reads a file source as a stream, applies the same operators as the
batch jobs and writes through a checkpoint, so a restart on the same
checkpoint processes only unseen input.  ``trigger`` is either
``"availableNow"`` (process everything available, then stop) or a
processing-time interval such as ``"5 minutes"``.

Sinks written with ``foreachBatch`` key their output by batch id and
overwrite only that batch's folder, so a batch replayed after a failure
replaces its own earlier attempt instead of duplicating it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from railpulse import schemas
from railpulse.functions.classify import count_delayed, round_half_up
from railpulse.operators.advisories import ADVISORY_COLUMNS, delays_in_force, flatten_advisories, poll_delays, station_notices
from railpulse.operators.boards import covered_departures, latest_departures, shown
from railpulse.operators.departures import departures_to_trips, select_feed
from railpulse.session import use_utc
from railpulse.sources.responses import reject_reason
from railpulse.sources.sinks import latest_version, version_path, versions, write_parquet
from railpulse.sources.workspace import is_folder

AVAILABLE_NOW = "availableNow"


def _with_trigger(writer, trigger: str):
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file source as a stream, with an explicit schema.

    ``path`` may be a folder, whatever its name, or a single file; a single
    file is watched through its folder with a file-name filter, since a file
    stream source lists folders.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if not is_folder(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def stream_trips(spark: SparkSession, source: DataFrame, sink_path: str, checkpoint: str,
                 trigger: str = "5 minutes") -> StreamingQuery:
    """Turn newly staged departure polls into trips rows appended to a Parquet table.

    No watermark: a late poll is processed whenever it arrives.  The file
    sink's commit log makes the append exactly-once across restarts.

    A task sorts its rows by date to write them, and a small file of polls
    holds very many trips.  Rows are therefore rebalanced by poll first: a task
    sorts a bounded number of them however much has arrived, also for one date.
    """
    use_utc(spark)
    trips = departures_to_trips(select_feed(source, "etd")).hint("rebalance", "ingested_at", "station_abbr")
    writer = (trips.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink_path)
              .partitionBy("ingestion_date"))
    return _with_trigger(writer, trigger).start()


def line_summary_stream(trips: DataFrame) -> DataFrame:
    """The all-history line summary as a streaming aggregation (one state row per line)."""
    return trips.groupBy("line_color").agg(
        F.count(F.lit(1)).alias("total_trains"),
        count_delayed(F.col("is_delayed")).alias("delayed"),
        round_half_up(F.avg("delay_seconds"), 1).alias("avg_delay_sec"),
        F.max("delay_seconds").alias("max_delay_sec"))


def stream_line_summary(spark: SparkSession, trips: DataFrame, table_root: str, checkpoint: str,
                        trigger: str = "5 minutes") -> StreamingQuery:
    """Keep the line summary current: each trigger writes the complete result as a new version."""
    use_utc(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(version_path(table_root, batch_id))

    writer = (line_summary_stream(trips).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return _with_trigger(writer, trigger).start()


def windowed_line_summary_stream(trips: DataFrame, duration: str = "30 minutes",
                                 lateness: str = "10 minutes") -> DataFrame:
    """Per-line summaries per tumbling window, finalised once the watermark passes."""
    w = F.window("ingested_at", duration)
    agg = (trips.withWatermark("ingested_at", lateness).groupBy(w.alias("_w"), "line_color").agg(
        F.count(F.lit(1)).alias("total_trains"),
        count_delayed(F.col("is_delayed")).alias("delayed"),
        round_half_up(F.avg("delay_seconds"), 1).alias("avg_delay_sec"),
        F.max("delay_seconds").alias("max_delay_sec")))
    return agg.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      "line_color", "total_trains", "delayed", "avg_delay_sec", "max_delay_sec")


def stream_windowed_line_summary(spark: SparkSession, trips: DataFrame, sink_path: str,
                                 checkpoint: str, trigger: str = "5 minutes",
                                 duration: str = "30 minutes",
                                 lateness: str = "10 minutes") -> StreamingQuery:
    """Append each half-hour window once, after the lateness allowance has passed."""
    use_utc(spark)
    writer = (windowed_line_summary_stream(trips, duration, lateness).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink_path))
    return _with_trigger(writer, trigger).start()


def stream_validate_responses(spark: SparkSession, responses: DataFrame, valid_path: str,
                              quarantine_path: str, checkpoint: str,
                              trigger: str = "5 minutes") -> StreamingQuery:
    """Route each arriving response to the valid sink or to quarantine with its reason."""
    use_utc(spark)

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reject_reason", reject_reason(batch)).persist()
        ok = checked.filter(F.col("reject_reason").isNull()).drop("reject_reason")
        bad = checked.filter(F.col("reject_reason").isNotNull())
        ok.write.mode("overwrite").parquet(f"{valid_path.rstrip('/')}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/batch_id={batch_id}")
        checked.unpersist()

    writer = responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
    return _with_trigger(writer, trigger).start()


def stream_advisory_latest(spark: SparkSession, snapshots: DataFrame, table_root: str,
                           checkpoint: str, trigger: str = "5 minutes") -> StreamingQuery:
    """Upsert the latest version of each notice into a versioned table per micro-batch.

    A version is ordered by (poll time, trimmed description), so a late poll
    never replaces a newer version.  Batch ``n`` merges into the newest table
    version below ``n`` and writes version ``n``; a replayed batch rewrites
    the same version from the same base.
    """
    use_utc(spark)
    columns = ADVISORY_COLUMNS[1:] + ["version_at"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        listings = flatten_advisories(batch).filter(F.col("advisory_id").isNotNull()) \
            .withColumn("version_at", F.col("ingested_at"))
        rows = listings.select("advisory_id", *columns)
        base = latest_version(spark, table_root, below=batch_id)
        if base is not None:
            rows = spark.read.parquet(version_path(table_root, base)).select(*rows.columns) \
                .unionByName(rows)
        order = F.struct("version_at", "description")
        merged = rows.groupBy("advisory_id").agg(
            F.max_by(F.struct(*columns), order).alias("_v")).select("advisory_id", "_v.*")
        write_parquet(merged, version_path(table_root, batch_id), mode="overwrite")

    writer = snapshots.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _with_trigger(writer, trigger).start()


def stream_station_board(spark: SparkSession, snapshots: DataFrame, table_root: str, checkpoint: str,
                         trigger: str = "5 minutes") -> StreamingQuery:
    """Keep each station's departures from its latest poll in a versioned table (``boards.covered_departures``).

    A newer poll replaces a station's rows; a late one never does.  Batch ``n``
    is merged into the newest version below ``n`` and written as version ``n``,
    so a batch that is run again after a failure changes nothing.
    """
    use_utc(spark)

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = covered_departures(batch)
        base = latest_version(spark, table_root, below=batch_id)
        if base is not None:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(version_path(table_root, base)))
        write_parquet(latest_departures(rows), version_path(table_root, batch_id), mode="overwrite")

    writer = snapshots.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return _with_trigger(writer, trigger).start()


def station_board(spark: SparkSession, table_root: str) -> DataFrame:
    """The live departure board as ``stream_station_board`` last wrote it."""
    return shown(spark.read.parquet(version_path(table_root, latest_version(spark, table_root))))


def stream_poll_delays(spark: SparkSession, trips: DataFrame, table_root: str, checkpoint: str,
                       trigger: str = "5 minutes") -> StreamingQuery:
    """Count delays per station and poll as trips arrive; each batch writes counts of its own, to be added up."""
    use_utc(spark)

    def count(batch: DataFrame, batch_id: int) -> None:
        write_parquet(poll_delays(batch), version_path(table_root, batch_id), mode="overwrite")

    writer = trips.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count)
    return _with_trigger(writer, trigger).start()


def live_advisory_delays(spark: SparkSession, notices_root: str, counts_root: str) -> DataFrame:
    """Delays while each station notice was in force, by all that has arrived so far.

    ``notices_root`` is kept by ``stream_advisory_latest`` and ``counts_root`` by
    ``stream_poll_delays``.  Neither stream waits for the other or drops late
    rows: trips are counted whether their notice is known yet or not, and a
    revised notice is matched with all counts anew.
    """
    notices = spark.read.parquet(version_path(notices_root, latest_version(spark, notices_root)))
    batches = [version_path(counts_root, number) for number in versions(spark, counts_root)]
    counts = spark.read.option("basePath", counts_root).parquet(*batches)
    return delays_in_force(station_notices(notices.withColumn("ingested_at", F.col("version_at"))), counts)


def snapshot_stream(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A stream of stored snapshot rows of one feed (``'etd'`` or ``'bsa'``)."""
    schema = schemas.ETD_SNAPSHOT if feed == "etd" else schemas.BSA_SNAPSHOT
    return read_stream(spark, path, schema)
