"""Staged snapshot files: landing, listing and reading.

The staging area holds one JSON envelope per line, partitioned by UTC date
and feed (``ingestion_date=.../feed_type=...``).  Landing only appends, so
earlier snapshots are never overwritten; reading uses the explicit snapshot
schema and keeps documents that do not fit it in ``_corrupt_record``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.parsing import iso_utc_timestamp
from railpulse.schemas import CORRUPT_RECORD, FEEDS, SNAPSHOT
from railpulse.sources.responses import schema_paths


def envelope_lines(envelopes: DataFrame) -> DataFrame:
    """Envelopes as JSON text, one per line.

    Line breaks in a valid payload stand only between its tokens, so a space
    does for them; all else is embedded unchanged.
    """
    head = F.regexp_replace(F.to_json(F.struct("ingested_at", "feed_type")), r"\}$", "")
    value = F.concat(head, F.lit(',"payload":'), F.regexp_replace("payload", r"[\r\n]+", " "), F.lit("}"))
    return envelopes.select(value.alias("value"), "ingestion_date", "feed_type")


def land_snapshots(envelopes: DataFrame, path: str) -> None:
    """Append envelopes as JSON lines, partitioned by ``ingestion_date`` and ``feed_type``."""
    lines = envelope_lines(envelopes).hint("rebalance", "ingestion_date", "feed_type")
    lines.write.mode("append").partitionBy("ingestion_date", "feed_type").text(path)


def read_snapshots(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read staged envelopes with the snapshot schema.

    ``multiline=False`` reads JSON lines (what ``land_snapshots`` writes);
    ``True`` reads one indented document per file.  An existing folder with
    no files gives an empty typed frame; a missing one is an error.
    """
    reader = (spark.read.schema(SNAPSHOT).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT_RECORD)
              .option("multiLine", multiline).option("recursiveFileLookup", False))
    return reader.json(path).select(*SNAPSHOT.fieldNames())


def staged_files(spark: SparkSession, path: str) -> DataFrame:
    """Staged files with their sizes (file contents are not read)."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path) \
        .select("path", "length")


def infer_staged_schema(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Infer the merged schema of all staged files and report ``(field_path, data_type)``.

    Schema inference is a distributed pass over the files; only the merged
    schema reaches the driver, to be listed as paths.
    """
    inferred = spark.read.option("multiLine", multiline).json(path).schema
    return spark.createDataFrame(schema_paths(inferred), "field_path string, data_type string")


def validate_snapshot_records(snapshots: DataFrame) -> DataFrame:
    """Staged envelopes with ``reject_reason``: the first of ``malformed`` (the
    document does not fit the snapshot schema), ``bad_timestamp``,
    ``unknown_feed`` and ``missing_payload``; NULL when valid.

    A document whose ``station`` or ``estimate`` arrives as an object instead
    of an array lands in ``_corrupt_record`` and is rejected here rather than
    silently yielding no rows.
    """
    reason = (F.when(F.col(CORRUPT_RECORD).isNotNull(), F.lit("malformed"))
              .when(iso_utc_timestamp(F.col("ingested_at")).isNull(), F.lit("bad_timestamp"))
              .when(F.coalesce(~F.col("feed_type").isin(*FEEDS), F.lit(True)), F.lit("unknown_feed"))
              .when(F.col("payload").isNull() | F.col("payload.root").isNull(), F.lit("missing_payload")))
    return snapshots.withColumn("reject_reason", reason)
