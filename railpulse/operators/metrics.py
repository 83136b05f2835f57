"""Aggregates over the trips table: the dashboard's datasets and the job's summary.

Every aggregate here is a hash aggregation with a map-side partial step, so
a hot key (a busy station, a long line) is reduced on each partition before
the shuffle and the shuffle carries one row per key per partition.  Rows are
observations: repeated rows count each time and nothing is deduplicated.

Two rounding conventions exist on purpose: the batch job's summaries round
half-up (``round_half_up``), the dashboard's figures round ties to even
(``round_half_even``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.classify import (
    category_hex, count_delayed, kpi_labels, line_hex, round_half_even, round_half_up,
)
from railpulse.operators.ranking import order_columns, top_k, top_k_per_group, with_position
from railpulse.schemas import SERVING_COLUMNS

BOARD_COLUMNS = ["station_name", "destination", "line_color", "minutes_to_departure",
                 "delay_seconds", "delay_category", "direction"]
CATEGORY_COLUMNS = {"on_time": "On Time", "minor": "Minor", "moderate": "Moderate",
                    "severe": "Severe"}
#: Bits of the bitmap of repeated hashes, 16 MB in all.
MARKS = 1 << 27


def _delay_summary(df: DataFrame, keys: list, count_name: str = "total_trains") -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        count_delayed(F.col("is_delayed")).alias("delayed"),
        round_half_up(F.avg("delay_seconds"), 1).alias("avg_delay_sec"),
        F.max("delay_seconds").alias("max_delay_sec"),
    )


def line_delay_summary(trips: DataFrame) -> DataFrame:
    """Per line colour (NULL kept): observations, delayed, mean (half-up 1 dp), worst."""
    return _delay_summary(trips, ["line_color"]).orderBy(
        F.col("avg_delay_sec").desc_nulls_last(), F.col("line_color").asc_nulls_last())


def daily_line_summary(trips: DataFrame) -> DataFrame:
    """``line_delay_summary`` per UTC date."""
    return _delay_summary(trips, ["ingestion_date", "line_color"]).select(
        "ingestion_date", "line_color", "total_trains", "delayed", "avg_delay_sec", "max_delay_sec")


def station_destination_summary(trips: DataFrame) -> DataFrame:
    """Delay summary per origin and destination code pair (NULL codes kept)."""
    return _delay_summary(trips, ["station_abbr", "destination_abbr"], "observations")


def windowed_line_summary(trips: DataFrame, duration: str = "30 minutes") -> DataFrame:
    """``line_delay_summary`` per tumbling window of ``ingested_at`` (UTC, hour-aligned)."""
    w = F.window("ingested_at", duration)
    return (_delay_summary(trips.withColumn("_w", w), ["_w", "line_color"])
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "line_color", "total_trains", "delayed", "avg_delay_sec", "max_delay_sec"))


def system_kpis(trips: DataFrame) -> DataFrame:
    """The headline figures in one row, from one scan.

    The worst line is the line of a row holding the largest delay; ties go
    to the smallest line name, a NULL line counting smallest.
    """
    delay = F.col("delay_seconds")
    worst_key = F.when(delay.isNotNull(), F.struct((-delay.cast("bigint")).alias("d"),
                                                   F.col("line_color").alias("l")))
    agg = trips.agg(
        F.count(F.lit(1)).alias("total_trains"),
        count_delayed(F.col("is_delayed")).alias("delayed_trains"),
        F.avg(delay).alias("_avg"),
        F.max(delay).alias("worst_delay"),
        F.min_by(F.col("line_color"), worst_key).alias("worst_delay_line"),
    )
    return agg.select(
        "total_trains", "delayed_trains",
        round_half_even(F.try_divide(F.col("delayed_trains") * F.lit(100.0),
                                     F.col("total_trains")), 1).alias("delayed_pct"),
        round_half_even(F.col("_avg"), 1).alias("avg_delay"),
        "worst_delay", "worst_delay_line",
    )


def total_trains(trips: DataFrame) -> DataFrame:
    """Row count (observations); also the post-load check."""
    return system_kpis(trips).select("total_trains")


def delayed_trains(trips: DataFrame) -> DataFrame:
    """Count of delayed rows."""
    return system_kpis(trips).select("delayed_trains")


def delayed_pct(trips: DataFrame) -> DataFrame:
    """Delayed rows as a percentage of all rows, ties-to-even 1 dp; NULL for no rows."""
    return system_kpis(trips).select("delayed_pct")


def avg_delay(trips: DataFrame) -> DataFrame:
    """Mean of all non-NULL delays, zeros included, ties-to-even 1 dp."""
    return system_kpis(trips).select("avg_delay")


def worst_delay(trips: DataFrame) -> DataFrame:
    """Largest delay."""
    return system_kpis(trips).select("worst_delay")


def worst_delay_line(trips: DataFrame) -> DataFrame:
    """Line of the single worst row (smallest line among ties, NULL counting smallest)."""
    return system_kpis(trips).select("worst_delay_line")


def kpi_captions(trips: DataFrame) -> DataFrame:
    """Captions under the delayed-share and worst-delay figures."""
    k = system_kpis(trips)
    return k.select(kpi_labels(F.col("delayed_pct"), F.col("worst_delay"),
                               F.col("worst_delay_line")).alias("c")).select("c.*")


# Display labels the dashboard shows for result columns.
DISPLAY_LABELS = {
    "station_name": "Station",
    "destination": "Destination",
    "line_color": "Line",
    "minutes_to_departure": "Departs In (min)",
    "delay_seconds": "Delay (sec)",
    "delay_category": "Category",
    "direction": "Direction",
    "avg_delay": "Avg Delay (sec)",
}


def display_columns(df: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Relabel result columns for display (only columns present are renamed)."""
    labels = DISPLAY_LABELS if labels is None else labels
    return df.withColumnsRenamed({k: v for k, v in labels.items() if k in df.columns})


def lines_by_avg_delay(summary: DataFrame, column: str = "avg_delay_sec") -> DataFrame:
    """Order a per-line summary by its rounded mean, highest first, ties by line."""
    return summary.orderBy(F.col(column).desc_nulls_last(), F.col("line_color").asc_nulls_last())


def preview_trips(trips: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the columns the batch job prints as a sample."""
    return trips.select("station_name", "destination", "line_color", "minutes_to_departure",
                        "delay_seconds", "delay_minutes", "is_delayed", "delay_category").limit(n)


def serving_trips(trips: DataFrame) -> DataFrame:
    """The dashboard's serving projection: 12 of the 16 trips columns."""
    return trips.select(*SERVING_COLUMNS)


def line_stats(trips: DataFrame) -> DataFrame:
    """Per known line: mean delay (ties-to-even 1 dp), observations, delayed."""
    return (trips.filter(F.col("line_color").isNotNull()).groupBy("line_color").agg(
        round_half_even(F.avg("delay_seconds"), 1).alias("avg_delay"),
        F.count(F.lit(1)).alias("total_trains"),
        count_delayed(F.col("is_delayed")).alias("delayed"),
    ).orderBy(F.col("avg_delay").desc_nulls_last(), "line_color"))


def category_counts(trips: DataFrame) -> DataFrame:
    """Observations per delay category, most frequent first."""
    return (trips.groupBy(F.col("delay_category").alias("category"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("category").asc_nulls_last()))


def category_share(trips: DataFrame) -> DataFrame:
    """Each category's percentage of all observations (unrounded).

    The window runs over the per-category counts, one row per category.
    """
    counts = trips.groupBy(F.col("delay_category").alias("category")).agg(
        F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("category", "count",
                         (F.col("count") * F.lit(100.0) / total).alias("share_pct"))


def station_avg_delay(trips: DataFrame) -> DataFrame:
    """Mean delay per origin station *name* (unrounded)."""
    return (trips.filter(F.col("station_name").isNotNull()).groupBy("station_name")
            .agg(F.avg("delay_seconds").alias("avg_delay")))


def top_delayed_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k station names with the highest unrounded mean delay, rounded afterwards."""
    means = station_avg_delay(trips).filter(F.col("avg_delay").isNotNull())
    head = top_k(means, [F.col("avg_delay").desc(), F.col("station_name").asc()], k)
    return head.select(F.col("position").cast("int"), "station_name",
                       round_half_even(F.col("avg_delay"), 1).alias("avg_delay"))


def line_direction_delay(trips: DataFrame) -> DataFrame:
    """Mean delay (ties-to-even 1 dp) per line and direction, in key order."""
    return (trips.filter(F.col("line_color").isNotNull() & F.col("direction").isNotNull())
            .groupBy("line_color", "direction")
            .agg(round_half_even(F.avg("delay_seconds"), 1).alias("avg_delay"))
            .orderBy("line_color", "direction"))


def line_ranking(trips: DataFrame) -> DataFrame:
    """Rank lines by unrounded mean delay, both ways; ties by line name.

    The ranking window runs over one row per line.
    """
    means = (trips.filter(F.col("line_color").isNotNull()).groupBy("line_color")
             .agg(F.avg("delay_seconds").alias("avg_delay"))
             .filter(F.col("avg_delay").isNotNull()))
    return means.select(
        "line_color", "avg_delay",
        F.row_number().over(Window.orderBy(F.col("avg_delay").desc(), "line_color")).alias("rank_most_delayed"),
        F.row_number().over(Window.orderBy(F.col("avg_delay").asc(), "line_color")).alias("rank_best"),
    )


def line_color_codes(trips: DataFrame) -> DataFrame:
    """Display colour of every line and delay category present."""
    lines = (trips.select(F.col("line_color").alias("value")).filter(F.col("value").isNotNull())
             .distinct().select(F.lit("line").alias("kind"), "value", line_hex(F.col("value")).alias("hex")))
    cats = (trips.select(F.col("delay_category").alias("value")).filter(F.col("value").isNotNull())
            .distinct().select(F.lit("category").alias("kind"), "value",
                               category_hex(F.col("value")).alias("hex")))
    return lines.unionByName(cats)


def category_by_line(trips: DataFrame) -> DataFrame:
    """Category mix per line (NULL kept) in wide form, one count column per category."""
    cat = F.col("delay_category")
    return trips.groupBy("line_color").agg(
        *[F.count_if(cat == F.lit(label)).alias(name) for name, label in CATEGORY_COLUMNS.items()])


def station_heatmap(trips: DataFrame) -> DataFrame:
    """Observations and mean delay per station code and UTC hour of day."""
    return (trips.filter(F.col("station_abbr").isNotNull())
            .groupBy("station_abbr", "ingestion_hour")
            .agg(F.count(F.lit(1)).alias("observations"), F.avg("delay_seconds").alias("avg_delay")))


def station_heatmap_wide(trips: DataFrame) -> DataFrame:
    """The heatmap as one row per station and one mean-delay column per hour 0-23."""
    return (trips.filter(F.col("station_abbr").isNotNull())
            .groupBy("station_abbr").pivot("ingestion_hour", list(range(24)))
            .agg(F.avg("delay_seconds")))


def hourly_delay_profile(trips: DataFrame) -> DataFrame:
    """System-wide observations, delayed share and mean delay per UTC hour."""
    return (trips.groupBy("ingestion_hour").agg(
        F.count(F.lit(1)).alias("observations"),
        count_delayed(F.col("is_delayed")).alias("delayed"),
        F.avg("delay_seconds").alias("avg_delay"))
        .select("ingestion_hour", "observations", "delayed",
                (F.col("delayed") * F.lit(100.0) / F.col("observations")).alias("delayed_pct"),
                "avg_delay"))


def delay_histogram(trips: DataFrame) -> DataFrame:
    """Observations per line (NULL kept) and one-minute delay bucket (NULL delay kept)."""
    bucket = F.floor(F.col("delay_seconds") / F.lit(60)).cast("int")
    return trips.groupBy("line_color", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("observations"))


def station_reliability_rank(trips: DataFrame, min_obs: int = 100) -> DataFrame:
    """Station codes ranked by delayed share, among codes with at least ``min_obs`` rows."""
    per_station = (trips.filter(F.col("station_abbr").isNotNull()).groupBy("station_abbr")
                   .agg(F.count(F.lit(1)).alias("observations"),
                        count_delayed(F.col("is_delayed")).alias("delayed"))
                   .filter(F.col("observations") >= F.lit(min_obs))
                   .withColumn("delayed_share", F.col("delayed") / F.col("observations")))
    return per_station.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("delayed_share").desc(), "station_abbr")))


def repeated_trip_rows(trips: DataFrame) -> DataFrame:
    """Per UTC date: rows, distinct rows (all columns, NULLs equal) and repeats.

    Only rows whose 64-bit hash repeats can be copies, and few do, so the
    shuffle carries a hash per row instead of sixteen columns.  The repeated
    hashes are marked in a bitmap of ``MARKS`` bits, which every task can hold
    however many there are.  Rows with a mark - copies, or others that share
    it - are grouped on their full content, which keeps the counts exact.
    """
    mark = F.pmod(F.xxhash64(*trips.columns), F.lit(MARKS)) + 1
    repeated = (trips.select(F.xxhash64(*trips.columns).alias("_h")).groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                .where("_n > 1").select((F.pmod("_h", F.lit(MARKS)) + 1).alias("_mark")))
    marks = (repeated.select(F.bitmap_bucket_number("_mark").alias("_bucket"), F.bitmap_bit_position("_mark").alias("_bit"))
             .repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    bit = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_marked = F.expr("_byte >> _bit & 1") == 1
    candidates = (trips.join(F.broadcast(marks), F.bitmap_bucket_number(mark) == F.col("_bucket"))
                  .withColumns({"_byte": byte, "_bit": (bit % 8).cast("int")}).where(is_marked))
    repeats = (candidates.groupBy(*trips.columns).agg((F.count(F.lit(1)) - 1).alias("_more"))
               .groupBy(F.col("ingestion_date").alias("_date")).agg(F.sum("_more").alias("_repeats")))
    rows = trips.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("rows"))
    more = F.coalesce("_repeats", F.lit(0))
    return rows.join(repeats, F.col("ingestion_date").eqNullSafe(F.col("_date")), "left").select(
        "ingestion_date", "rows", (F.col("rows") - more).alias("distinct_rows"), more.alias("repeated"))


def top_delayed_trains(trips: DataFrame, k: int = 5) -> DataFrame:
    """The k most delayed observations; ties by station, destination, line, category."""
    delayed = trips.filter(F.col("is_delayed") == F.lit("Yes")).select(
        "station_name", "destination", "line_color", "delay_seconds", "delay_category")
    order = order_columns(["delay_seconds"], ["station_name", "destination", "line_color",
                                              "delay_category"])
    return top_k(delayed, order, k).select(
        "position", "station_name", "destination", "line_color", "delay_seconds", "delay_category")


def _board(rows: DataFrame) -> DataFrame:
    order = order_columns(["delay_seconds"], [c for c in BOARD_COLUMNS if c != "delay_seconds"])
    return with_position(rows.select(*BOARD_COLUMNS), order).select("position", *BOARD_COLUMNS)


def delayed_board(trips: DataFrame) -> DataFrame:
    """Every delayed observation over all history, worst first, with its position."""
    return _board(trips.filter(F.col("is_delayed") == F.lit("Yes")))


def latest_poll_rows(trips: DataFrame) -> DataFrame:
    """Rows of the latest poll instant in the table.

    The instant is a scalar subquery (one global maximum), so no join is needed.
    """
    latest = trips.select(F.max("ingested_at")).scalar()
    return trips.filter(F.col("ingested_at") == latest)


def current_delayed_board(trips: DataFrame) -> DataFrame:
    """The delayed board restricted to the latest poll instant; may be empty."""
    latest = latest_poll_rows(trips)
    return _board(latest.filter(F.col("is_delayed") == F.lit("Yes")))


def trips_by_delay(trips: DataFrame) -> DataFrame:
    """The serving view: every row's display columns, worst delay first, with position."""
    order = order_columns(["delay_seconds"], [c for c in SERVING_COLUMNS if c != "delay_seconds"])
    return with_position(trips.select(*SERVING_COLUMNS), order).select("position", *SERVING_COLUMNS)


def top_delays_per_line(trips: DataFrame, k: int = 3) -> DataFrame:
    """Each line's k worst delayed observations with where and when."""
    rows = (trips.filter(F.col("line_color").isNotNull() & F.col("delay_seconds").isNotNull())
            .select("line_color", "delay_seconds", "ingested_at", "station_abbr", "destination_abbr"))
    order = order_columns(["delay_seconds"], ["ingested_at", "station_abbr", "destination_abbr"])
    return top_k_per_group(rows, ["line_color"], order, k).select(
        "line_color", "rank", "delay_seconds", "ingested_at", "station_abbr", "destination_abbr")


def weekly_line_change(trips: DataFrame, end=None) -> DataFrame:
    """Each line's mean delay over the latest seven dates against the seven before.

    ``end`` defaults to the latest date in the table (a scalar subquery); the
    date filter prunes to the fourteen dates before aggregating.
    """
    end_col = F.lit(end).cast("date") if end is not None else \
        trips.select(F.max("ingestion_date")).scalar()
    d = F.col("ingestion_date")
    recent = d >= F.date_sub(end_col, 6)
    rows = trips.filter(F.col("line_color").isNotNull() & (d <= end_col) & (d >= F.date_sub(end_col, 13)))
    delay = F.col("delay_seconds")
    agg = rows.groupBy("line_color").agg(
        F.avg(F.when(recent, delay)).alias("recent_avg"),
        F.avg(F.when(~recent, delay)).alias("prior_avg"))
    return agg.withColumn("change", F.col("recent_avg") - F.col("prior_avg"))


def line_delay_percentiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 delay per line from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded summary per line and partition and
    merges them after the shuffle; ``accuracy`` bounds the rank error to
    ``1 / accuracy`` of the line's rows.
    """
    rows = trips.filter(F.col("line_color").isNotNull() & F.col("delay_seconds").isNotNull())
    pct = F.percentile_approx("delay_seconds", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("line_color").agg(F.count(F.lit(1)).alias("observations"), pct.alias("_p")).select(
        "line_color", "observations",
        F.col("_p")[0].cast("int").alias("p50"), F.col("_p")[1].cast("int").alias("p90"),
        F.col("_p")[2].cast("int").alias("p99"))


def approx_distinct_stations_per_day(trips: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct origin stations and connections per UTC date.

    HyperLogLog sketches are built per partition and merged, so each date
    carries a fixed-size state through the shuffle whatever its row count.
    Small counts stay exact (the sketch keeps a list of hashes until it
    fills).  A connection is encoded unambiguously as length-prefixed codes;
    station codes get a prefix because sketches pass over empty text.
    """
    s, d = F.col("station_abbr"), F.col("destination_abbr")
    pair = F.when(s.isNotNull() & d.isNotNull(),
                  F.concat(F.length(s).cast("string"), F.lit(":"), s, d))
    return trips.groupBy("ingestion_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), s), lg_config_k)).alias("stations"),
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_config_k)).alias("connections"))
