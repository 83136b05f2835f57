"""Service advisories as tables.

An advisory poll lists the notices live upstream at that moment, so a notice
appears in many polls and a revised notice keeps its id with a new text.
The operators here unnest the listings, parse the feed's local times, pick
each notice's latest version and split its sightings into episodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.functions.classify import count_delayed, ingestion_date
from railpulse.functions.parsing import (
    advisory_local_time, feed_local_time, iso_utc_timestamp, unwrap_text,
)
from railpulse.operators.joins import measured
from railpulse.operators.sequences import day_chunk, sequence_context

ADVISORY_COLUMNS = ["advisory_id", "station", "advisory_type", "description", "sms_text",
                    "posted", "expires"]


def flatten_advisories(snapshots: DataFrame) -> DataFrame:
    """One row per advisory listing, texts unwrapped and trimmed."""
    rows = snapshots.select(
        "ingested_at",
        F.col("payload.root.date").alias("feed_date"),
        F.col("payload.root.time").alias("feed_time"),
        F.explode("payload.root.bsa").alias("n"))
    n = F.col("n")
    return rows.select(
        iso_utc_timestamp(F.col("ingested_at")).alias("ingested_at"),
        n.getField("@id").alias("advisory_id"),
        n.getField("station").alias("station"),
        n.getField("type").alias("advisory_type"),
        unwrap_text(n.getField("description")).alias("description"),
        unwrap_text(n.getField("sms_text")).alias("sms_text"),
        n.getField("posted").alias("posted"),
        n.getField("expires").alias("expires"),
        "feed_date", "feed_time")


def advisory_times(advisories: DataFrame) -> DataFrame:
    """The listing's local-time strings as UTC instants."""
    return advisories.select(
        "ingested_at", "advisory_id",
        advisory_local_time(F.col("posted")).alias("posted_at"),
        advisory_local_time(F.col("expires")).alias("expires_at"),
        feed_local_time(F.col("feed_date"), F.col("feed_time")).alias("feed_at"))


def _version_order() -> list[Column]:
    return [F.col("ingested_at").desc_nulls_last(), F.col("description").desc_nulls_last()]


def latest_versions(advisories: DataFrame) -> DataFrame:
    """Each notice's latest listing: greatest poll time, ties to the greatest text.

    Listings first reduce, by hash aggregation, to one row per distinct
    version of a notice with the last poll that carried it; the arg-max then
    runs over those few versions per notice.  A notice listed in every poll
    therefore never gathers all its listings on one task.
    """
    listed = advisories.filter(F.col("advisory_id").isNotNull())
    # the feed's clock differs in every poll, so it is no part of a version
    listed = listed.drop("feed_date", "feed_time")
    fields = [c for c in listed.columns if c not in ("advisory_id", "ingested_at")]
    versions = listed.groupBy("advisory_id", *fields).agg(F.max("ingested_at").alias("ingested_at"))
    order = F.struct(F.col("ingested_at"), F.col("description"))
    row = F.struct(F.col("ingested_at"), *[F.col(c) for c in fields])
    latest = versions.groupBy("advisory_id").agg(F.max_by(row, order).alias("_v"))
    return latest.select("advisory_id", "_v.*").select(*listed.columns)


def latest_poll_time(snapshots: DataFrame) -> Column:
    """The greatest poll time of a snapshot table, as a scalar subquery.

    Taken over all polls, including those that list no notice.
    """
    return snapshots.select(F.max(iso_utc_timestamp(F.col("ingested_at")))).scalar()


def active_advisories(advisories: DataFrame, at=None) -> DataFrame:
    """Notices in force at instant ``at``, each in its latest version known by then.

    ``at`` is a timestamp value or a ``Column`` (such as ``latest_poll_time``
    of the polls); it defaults to the latest listing time.
    """
    if at is None:
        at_col = advisories.select(F.max("ingested_at")).scalar()
    elif isinstance(at, Column):
        at_col = at
    else:
        at_col = F.lit(at).cast("timestamp")
    known = advisories.filter(F.col("ingested_at") <= at_col)
    latest = latest_versions(known).withColumns({
        "posted_at": advisory_local_time(F.col("posted")),
        "expires_at": advisory_local_time(F.col("expires")),
    })
    live = latest.filter((F.col("posted_at") <= at_col)
                         & (F.col("expires_at").isNull() | (at_col < F.col("expires_at"))))
    return live.select("advisory_id", "station", "advisory_type", "description", "sms_text",
                       "posted_at", "expires_at", F.col("ingested_at").alias("version_at"))


def advisory_history(advisories: DataFrame) -> DataFrame:
    """One row per notice: latest version, first and last sighting, distinct versions.

    Listings reduce to one row per distinct listing content first (hash
    aggregation), so the per-notice step sees versions, not sightings.
    """
    listed = advisories.filter(F.col("advisory_id").isNotNull())
    content = ADVISORY_COLUMNS[1:]
    per_version = listed.groupBy("advisory_id", *content).agg(
        F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last"))
    order = F.struct(F.col("_last"), F.col("description"))
    version = F.struct(*[F.col(c) for c in content])
    history = per_version.groupBy("advisory_id").agg(
        F.max_by(version, order).alias("_v"),
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"),
        F.count_distinct(F.struct("description", "sms_text", "posted")).alias("versions"))
    return history.select("advisory_id", "_v.*", "first_seen", "last_seen", "versions")


def advisory_episodes(advisories: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Episodes of continuous presence: sightings no more than ``gap_minutes`` apart.

    Sightings reduce to distinct (id, poll instant) first, so repeated polls
    count once; gaps and episode numbers are computed per UTC day and
    stitched across days, so a notice listed in every poll is spread out.
    """
    sightings = (advisories.filter(F.col("advisory_id").isNotNull())
                 .select("advisory_id", "ingested_at").filter(F.col("ingested_at").isNotNull())
                 .distinct())
    limit = F.lit(gap_minutes * 60_000_000)

    def new_episode() -> Column:
        gap = F.unix_micros("ingested_at") - F.unix_micros("prev_ingested_at")
        return F.when(gap.isNull() | (gap > limit), 1).otherwise(0)

    numbered = sequence_context(sightings, ["advisory_id"], ["ingested_at"],
                                day_chunk(F.col("ingested_at")), previous=["ingested_at"],
                                flags={"_new": new_episode}, running=["_new"]) \
        .withColumnRenamed("run__new", "_episode")
    episodes = numbered.groupBy("advisory_id", "_episode").agg(
        F.min("ingested_at").alias("episode_start"), F.max("ingested_at").alias("episode_end"),
        F.count(F.lit(1)).alias("sightings"))
    minutes = (F.unix_micros("episode_end") - F.unix_micros("episode_start")) / F.lit(60_000_000.0)
    return episodes.select("advisory_id", "episode_start", "episode_end", "sightings",
                           minutes.alias("minutes"))


def station_notices(listings: DataFrame) -> DataFrame:
    """The latest version of each notice for one station with a readable posting time, and when it was in force.

    ``listings`` may be all of them or each notice's latest.  A notice is in
    force in [posted, expires), or up to and with its last sighting when its
    expiry is unknown.
    """
    # the latest version stands in the notice's last sighting
    latest = latest_versions(listings.where("advisory_id IS NOT NULL"))
    expires = advisory_local_time(F.col("expires"))
    notices = latest.select("advisory_id", "station", advisory_local_time(F.col("posted")).alias("_from"),
                            F.coalesce(expires, "ingested_at").alias("_to"), expires.isNull().alias("_closed"))
    return notices.where("station IS NOT NULL AND station <> 'ALL' AND _from IS NOT NULL")


def poll_delays(trips: DataFrame) -> DataFrame:
    """Observations, delayed ones, known delays and their sum per station and poll: partial counts that can be added up."""
    return trips.where("station_abbr IS NOT NULL").groupBy("station_abbr", "ingested_at").agg(
        F.count(F.lit(1)).alias("observations"), count_delayed(F.col("is_delayed")).alias("delayed"),
        F.count("delay_seconds").alias("known"), F.coalesce(F.sum("delay_seconds"), F.lit(0)).alias("delay"))


def delays_in_force(notices: DataFrame, counts: DataFrame) -> DataFrame:
    """Delays at a notice's station while it was in force, from ``station_notices`` and ``poll_delays``.

    Each notice's interval is expanded into the UTC dates it covers, and counts
    join on (station, date) before the exact interval test, so a busy station's
    polls spread over its dates instead of meeting one key.  The interval side
    is broadcast when it is small enough.
    """
    spans = measured(notices.where("_to >= _from").withColumn(
        "_date", F.explode(F.sequence(ingestion_date(F.col("_from")), ingestion_date(F.col("_to"))))))
    at = F.col("ingested_at")
    inside = (at >= F.col("_from")) & F.when(F.col("_closed"), at <= F.col("_to")).otherwise(at < F.col("_to"))
    here = (F.col("station_abbr") == F.col("station")) & (ingestion_date(at) == F.col("_date"))
    matched = counts.join(spans, here & inside).groupBy("advisory_id").agg(
        F.sum("observations").alias("observations"), F.sum("delayed").alias("delayed"),
        F.try_divide(F.sum("delay"), F.sum("known")).alias("avg_delay"))
    return notices.select("advisory_id", "station").join(matched, "advisory_id", "left").select(
        "advisory_id", "station", F.coalesce("observations", F.lit(0)).alias("observations"),
        F.coalesce("delayed", F.lit(0)).alias("delayed"), "avg_delay")


def advisory_station_delays(advisories: DataFrame, trips: DataFrame) -> DataFrame:
    """Delays observed at a notice's station while the notice was in force."""
    return delays_in_force(station_notices(advisories), poll_delays(trips))
