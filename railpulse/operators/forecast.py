"""Baselines and short-term forecasts of line delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.operators.joins import measured

DEFAULT_CUTOFF = "2025-11-10T00:00:00Z"


def fitted_delay_baseline(trips: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                          threshold: float = 3.0) -> DataFrame:
    """Fit mean and sample deviation per (line, UTC hour) before ``cutoff`` and
    count the later observations lying more than ``threshold`` deviations away.

    The fitted table has one row per line and hour; it is broadcast to the
    scoring rows behind a size check, and the scoring counts are a plain
    aggregation, so no observation is ever gathered per group.
    """
    at = F.lit(cutoff).cast("timestamp")
    rows = trips.filter(F.col("line_color").isNotNull() & F.col("delay_seconds").isNotNull())
    keys = ["line_color", "ingestion_hour"]
    fitted = rows.filter(F.col("ingested_at") < at).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("train_rows"), F.avg("delay_seconds").alias("train_mean"),
        F.stddev_samp("delay_seconds").alias("train_sd"))
    fitted = measured(fitted)
    scoring = rows.filter(F.col("ingested_at") >= at).join(fitted, keys)
    sd = F.col("train_sd")
    far = (sd.isNotNull() & (sd != 0)
           & (F.abs(F.col("delay_seconds") - F.col("train_mean")) / sd > F.lit(threshold)))
    scored = scoring.groupBy(*keys).agg(F.count(F.lit(1)).alias("scored"),
                                        F.count_if(far).alias("flagged"))
    return fitted.join(scored, keys, "left").select(
        *keys, "train_rows", "train_mean", "train_sd",
        F.coalesce(F.col("scored"), F.lit(0)).alias("scored"),
        F.coalesce(F.col("flagged"), F.lit(0)).alias("flagged"))


def delay_forecast(trips: DataFrame, duration_minutes: int = 30, history: int = 4,
                   decay: float = 0.5) -> DataFrame:
    """One-step-ahead forecast of each line's mean delay per half-hour window.

    For every line and observed window, the forecast for the *next* window is
    a weighted mean of the line's last ``history`` observed window means
    (this one included), each weighted by its row count times
    ``decay ** age`` where age counts windows back from this one.
    ``last_avg_delay`` is the mean of the window the forecast is made from
    (the naive forecast), and ``actual_avg_delay`` is the next window's
    observed mean, NULL when that window has no rows yet, so forecasts can be
    scored on held-out windows.
    """
    step = duration_minutes * 60_000_000
    rows = trips.filter(F.col("line_color").isNotNull() & F.col("delay_seconds").isNotNull())
    slot = F.floor(F.unix_micros("ingested_at") / F.lit(step))
    windows = rows.groupBy("line_color", slot.alias("_slot")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("delay_seconds").alias("_sum"))
    ordered = Window.partitionBy("line_color").orderBy("_slot")
    recent = ordered.rowsBetween(-(history - 1), 0)
    hist = F.collect_list(F.struct("_slot", "_n", "_sum")).over(recent)
    weight = lambda x: x.getField("_n") * F.pow(F.lit(decay), F.col("_slot") - x.getField("_slot"))
    num = F.aggregate(hist, F.lit(0.0), lambda acc, x: acc + weight(x) * x.getField("_sum") / x.getField("_n"))
    den = F.aggregate(hist, F.lit(0.0), lambda acc, x: acc + weight(x))
    nxt = F.lead(F.struct("_slot", "_n", "_sum")).over(ordered)
    target = F.col("_slot") + F.lit(1)
    out = windows.select(
        "line_color", "_slot",
        (num / den).alias("forecast_avg_delay"),
        F.size(hist).alias("windows_used"),
        (F.col("_sum") / F.col("_n")).alias("last_avg_delay"),
        F.when(nxt.getField("_slot") == target,
               nxt.getField("_sum") / nxt.getField("_n")).alias("actual_avg_delay"))
    start = F.timestamp_micros((F.col("_slot") + F.lit(1)) * F.lit(step))
    return out.select(
        "line_color", start.alias("window_start"),
        F.timestamp_micros((F.col("_slot") + F.lit(2)) * F.lit(step)).alias("window_end"),
        "forecast_avg_delay", "last_avg_delay", "actual_avg_delay", "windows_used")


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Held-out accuracy of ``delay_forecast`` per line.

    Scores every forecast whose target window was observed: mean absolute
    error of the forecast, and of the naive forecast that repeats the mean of
    the window it is made from, over the same windows, so the weighting can
    be judged against it.  A plain aggregation per line: no window needed.
    """
    scored = forecasts.filter(F.col("actual_avg_delay").isNotNull())
    err = F.abs(F.col("forecast_avg_delay") - F.col("actual_avg_delay"))
    naive_err = F.abs(F.col("last_avg_delay") - F.col("actual_avg_delay"))
    return scored.groupBy("line_color").agg(
        F.count(F.lit(1)).alias("windows_scored"),
        F.avg(err).alias("forecast_mae"),
        F.avg(naive_err).alias("naive_mae"))
