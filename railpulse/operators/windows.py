"""Analytic operators over the trips table: z-scores, rolling means, runs.

Window functions partition by a key and sort within it, so a hot key would
put its rows on one task.  Each operator here first reduces rows to one per
key and instant (a map-side-combined aggregation), which bounds a partition
by the number of poll instants rather than by the number of observations,
and the rolling mean additionally splits each line by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.classify import count_delayed, round_half_up
from railpulse.operators.joins import measured
from railpulse.operators.sequences import day_chunk, sequence_context


def delay_anomalies(trips: DataFrame, by: tuple[str, ...] = ("line_color",),
                    threshold: float = 3.0) -> DataFrame:
    """Every row with its z-score within its group and an anomaly flag.

    Group statistics come from one aggregation (one row per group) joined
    back with a null-safe key, broadcast when the group count is small; a
    window over the group would send a whole line to one task.
    """
    keys = [f"_key{i}" for i in range(len(by))]
    stats = trips.groupBy(*[F.col(c).alias(k) for c, k in zip(by, keys)]).agg(
        F.avg("delay_seconds").alias("_mean"), F.stddev_samp("delay_seconds").alias("_sd"))
    stats = measured(stats)
    cond = None
    for column, key in zip(by, keys):
        c = F.col(column).eqNullSafe(F.col(key))
        cond = c if cond is None else cond & c
    joined = trips.join(stats, cond, "left")
    sd = F.col("_sd")
    z = F.when(sd.isNotNull() & (sd != 0),
               (F.col("delay_seconds") - F.col("_mean")) / sd)
    return joined.select(
        *trips.columns,
        z.alias("z_score"),
        F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)).alias("is_anomaly"))


def rolling_line_delay(trips: DataFrame, minutes: int = 60) -> DataFrame:
    """Per line and poll instant t, rows and mean delay over (t - minutes, t].

    Rows are first reduced to one per line and instant.  A window's figures are
    the running sums up to its end less those up to its start, so every mean
    costs the same however many polls its window spans.  Sums run per line and
    stretch of two windows' length, so no line is processed by a single task.
    An instant goes to its own stretch and, if windows of the next one reach
    back to it, to that one too.
    """
    span = minutes * 60_000_000
    stretch = lambda us: F.floor(us / F.lit(2 * span))
    points = (trips.filter(F.col("line_color").isNotNull())
              .groupBy("line_color", "ingested_at")
              .agg(F.count(F.lit(1)).alias("_rows"), F.sum("delay_seconds").alias("_sum"), F.count("delay_seconds").alias("_n"))
              .withColumn("_us", F.unix_micros("ingested_at")).drop("ingested_at"))
    us = F.col("_us")
    placed = points.withColumn("_stretch", F.explode_outer(F.sequence(stretch(us), stretch(us + F.lit(span - 1)))))
    in_order = Window.partitionBy("line_color", "_stretch").orderBy("_us")
    upto, before = [in_order.rangeBetween(Window.unboundedPreceding, end) for end in (0, -span)]
    # rows without a time form a window of their own, with nothing before it
    inside = lambda c: F.sum(c).over(upto) - F.coalesce(F.when(us.isNotNull(), F.sum(c).over(before)), F.lit(0))
    rolled = placed.select("line_color", "_us", "_stretch", inside("_rows").alias("rows_in_window"),
                           inside("_sum").alias("_total"), inside("_n").alias("_count"))
    return rolled.filter(F.col("_stretch").eqNullSafe(stretch(us))).select(
        "line_color", F.timestamp_micros("_us").alias("ingested_at"), "rows_in_window",
        F.when(F.col("_count") > 0, F.col("_total") / F.col("_count")).alias("rolling_avg_delay"))


def delay_incidents(trips: DataFrame) -> DataFrame:
    """Maximal runs of consecutive delayed poll instants per station and line.

    Each (station, line, instant) is reduced to "any row delayed" and the
    largest delay.  An instant's run number is the count of non-delayed
    instants up to it (gaps and islands), computed per UTC day and stitched
    across days, so a busy station's history is spread over many tasks.
    """
    points = (trips.filter(F.col("station_abbr").isNotNull() & F.col("line_color").isNotNull())
              .groupBy("station_abbr", "line_color", "ingested_at")
              .agg(F.max(F.col("is_delayed") == F.lit("Yes")).alias("_delayed"),
                   F.max("delay_seconds").alias("_max"))
              .withColumn("_calm", F.when(F.col("_delayed"), 0).otherwise(1)))
    numbered = sequence_context(points, ["station_abbr", "line_color"], ["ingested_at"],
                                day_chunk(F.col("ingested_at")), running=["_calm"])
    return (numbered.filter(F.col("_delayed"))
            .groupBy("station_abbr", "line_color", "run__calm")
            .agg(F.min("ingested_at").alias("start_at"), F.max("ingested_at").alias("end_at"),
                 F.count(F.lit(1)).alias("polls"), F.max("_max").alias("max_delay"))
            .drop("run__calm"))


def station_name_history(trips: DataFrame) -> DataFrame:
    """Periods during which each station code carried each name (type-2 dimension).

    Rows reduce to distinct (code, instant, name); a period is a maximal run
    of the same name in (instant, name) order.  The previous name is found per
    UTC day and stitched across days; the period ends come from a window
    over the period starts only (one row per rename).
    """
    points = (trips.filter(F.col("station_abbr").isNotNull() & F.col("station_name").isNotNull())
              .select("station_abbr", "ingested_at", "station_name").distinct())
    seq = sequence_context(points, ["station_abbr"], ["ingested_at", "station_name"],
                           day_chunk(F.col("ingested_at")), previous=["station_name"])
    starts = seq.filter(F.col("prev_station_name").isNull()
                        | (F.col("prev_station_name") != F.col("station_name")))
    w = Window.partitionBy("station_abbr").orderBy("ingested_at", "station_name")
    return starts.select(
        "station_abbr", "station_name", F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def worst_and_best_lines(trips: DataFrame, duration: str) -> DataFrame:
    """Per window ``_w``: the figures of its ``worst`` and its ``best`` line.

    One aggregation per (window, line, delay value) keeps the smallest
    station name seen with each delay; a second per (window, line) rolls it
    up, taking the peak station from the largest delay; a third picks the
    worst and best line of each window with ``min_by`` over (mean, name).
    """
    rows = trips.filter(F.col("line_color").isNotNull() & F.col("delay_seconds").isNotNull())
    w = F.window("ingested_at", duration)
    per_delay = rows.groupBy(w.alias("_w"), "line_color", "delay_seconds").agg(
        F.count(F.lit(1)).alias("_n"), count_delayed(F.col("is_delayed")).alias("_d"),
        F.min("station_name").alias("_station"))
    per_line = per_delay.groupBy("_w", "line_color").agg(
        F.sum("_n").alias("total"), F.sum("_d").alias("delayed"),
        (F.sum(F.col("delay_seconds").cast("bigint") * F.col("_n")) / F.sum("_n")).alias("mean"),
        F.max("delay_seconds").alias("peak"),
        F.max_by("_station", "delay_seconds").alias("peak_station"))
    line_facts = F.struct("line_color", "mean", "peak", "peak_station", "delayed", "total")
    return per_line.groupBy("_w").agg(
        F.min_by(line_facts, F.struct(-F.col("mean"), F.col("line_color"))).alias("worst"),
        F.min_by(line_facts, F.struct(F.col("mean"), F.col("line_color"))).alias("best"))


def delay_digest(trips: DataFrame, duration: str = "30 minutes") -> DataFrame:
    """The half-hourly report: worst and best line per window, with texts."""
    per_window = worst_and_best_lines(trips, duration)
    worst, best = F.col("worst"), F.col("best")
    avg = round_half_up(worst.getField("mean"), 1)
    report = per_window.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        worst.getField("line_color").alias("worst_line"), avg.alias("worst_avg_delay"),
        worst.getField("peak").alias("worst_peak_delay"),
        worst.getField("peak_station").alias("peak_station"),
        worst.getField("delayed").alias("worst_delayed"), worst.getField("total").alias("worst_total"),
        best.getField("line_color").alias("best_line"), best.getField("delayed").alias("best_delayed"))
    return report.withColumns({
        "commuter_update": F.format_string(
            "Between %s and %s UTC the %s line ran %.1f s late on average; %d of %d trains were delayed.",
            F.date_format("window_start", "HH:mm"), F.date_format("window_end", "HH:mm"),
            F.col("worst_line"), F.col("worst_avg_delay"), F.col("worst_delayed"), F.col("worst_total")),
        "operations_alert": F.format_string(
            "%s line: peak delay %d s at %s; mean %.1f s.",
            F.col("worst_line"), F.col("worst_peak_delay"),
            F.coalesce(F.col("peak_station"), F.lit("an unnamed station")), F.col("worst_avg_delay")),
        "tip": F.format_string(
            "Expect delays on the %s line; the %s line is running best with %d delayed trains.",
            F.col("worst_line"), F.col("best_line"), F.col("best_delayed")),
    })


def delay_digest_texts(trips: DataFrame, duration: str = "30 minutes") -> DataFrame:
    """The half-hourly report in fixed wording for riders and operators, one row per window.

    Without a named peak station the update leaves the place out; where one
    line is both worst and best, the texts speak of that line alone.
    """
    def text(*parts: str | Column) -> Column:
        return F.concat(*[F.lit(part) if isinstance(part, str) else part.cast("string") for part in parts])

    worst, best = F.col("worst"), F.col("best")
    line, other = worst["line_color"], best["line_color"]
    near = F.coalesce(text(" near ", worst["peak_station"]), F.lit(""))
    average = round_half_up(worst["mean"], 0).cast("bigint")
    update = text("The ", line, " line is experiencing the worst delays system-wide, averaging ", average,
                  " seconds with a peak delay of ", worst["peak"], " seconds", near, ".")
    tip = text("Add 10-15 minutes to ", line, " line journeys")
    return worst_and_best_lines(trips, duration).select(
        F.col("_w.start").alias("window_start"),
        F.when(line == other, update).otherwise(text(update, " The ", other, " line is performing well."))
        .alias("commuter_update"),
        text("PRIORITY: ", line, " line requires immediate attention - ", worst["delayed"], " of ", worst["total"],
             " trains delayed.").alias("operations_alert"),
        F.when(line == other, text(tip, ".")).otherwise(text(
            tip, " or consider switching to the ", other, " line which has only ", best["delayed"], " delayed trains."))
        .alias("tip"))
