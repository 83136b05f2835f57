"""Dashboard figures stored per date, and the datasets that add them up.

A row holds what the trips of one date, station, line, direction and category
come to.  Counts, sums and maxima can be merged, so any choice of dates gives
the same datasets as the trips of those dates, and a new day costs only its own
trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railpulse.functions.classify import count_delayed, round_half_even
from railpulse.operators.ranking import top_k
from railpulse.schemas import TRIPS

KEY = ["ingestion_date", "station_name", "line_color", "direction", "delay_category"]
FIGURES = (StructType([TRIPS[name] for name in KEY]).add("trains", "long").add("delayed", "long")
           .add("known_delays", "long").add("delay_sum", "long").add("max_delay", "integer"))


def daily_figures(trips: DataFrame) -> DataFrame:
    """The stored figures of the trips' dates."""
    return trips.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("trains"), count_delayed(F.col("is_delayed")).alias("delayed"),
        F.count("delay_seconds").alias("known_delays"), F.coalesce(F.sum("delay_seconds"), F.lit(0)).alias("delay_sum"),
        F.max("delay_seconds").alias("max_delay"))


def mean_delay() -> Column:
    """The mean of all known delays; NULL without any."""
    return F.try_divide(F.sum("delay_sum"), F.sum("known_delays"))


def system_kpis(figures: DataFrame) -> DataFrame:
    """``metrics.system_kpis`` of the figures' dates."""
    worst = F.when(F.col("max_delay").isNotNull(), F.struct((-F.col("max_delay").cast("long")).alias("d"), "line_color"))
    total = figures.agg(
        F.coalesce(F.sum("trains"), F.lit(0)).alias("total_trains"), F.coalesce(F.sum("delayed"), F.lit(0)).alias("delayed_trains"),
        mean_delay().alias("mean"), F.max("max_delay").alias("worst_delay"), F.min_by("line_color", worst).alias("worst_delay_line"))
    return total.select("total_trains", "delayed_trains",
                        round_half_even(F.try_divide(F.col("delayed_trains") * F.lit(100.0), "total_trains")).alias("delayed_pct"),
                        round_half_even(F.col("mean")).alias("avg_delay"), "worst_delay", "worst_delay_line")


def line_stats(figures: DataFrame) -> DataFrame:
    """``metrics.line_stats`` of the figures' dates."""
    return figures.where("line_color IS NOT NULL").groupBy("line_color").agg(
        round_half_even(mean_delay()).alias("avg_delay"), F.sum("trains").alias("total_trains"),
        F.sum("delayed").alias("delayed")).orderBy(F.desc_nulls_last("avg_delay"), "line_color")


def category_counts(figures: DataFrame) -> DataFrame:
    """``metrics.category_counts`` of the figures' dates."""
    return figures.groupBy(F.col("delay_category").alias("category")).agg(F.sum("trains").alias("count")).orderBy(
        F.desc("count"), F.asc_nulls_last("category"))


def top_delayed_stations(figures: DataFrame, k: int = 10) -> DataFrame:
    """``metrics.top_delayed_stations`` of the figures' dates."""
    means = figures.where("station_name IS NOT NULL").groupBy("station_name").agg(mean_delay().alias("mean")).where("mean IS NOT NULL")
    return top_k(means, [F.desc("mean"), F.asc("station_name")], k).select(
        "position", "station_name", round_half_even(F.col("mean")).alias("avg_delay"))


def line_direction_delay(figures: DataFrame) -> DataFrame:
    """``metrics.line_direction_delay`` of the figures' dates."""
    return figures.where("line_color IS NOT NULL AND direction IS NOT NULL").groupBy("line_color", "direction").agg(
        round_half_even(mean_delay()).alias("avg_delay")).orderBy("line_color", "direction")


DATASETS = {"system_kpis": system_kpis, "line_stats": line_stats, "category_counts": category_counts,
            "top_delayed_stations": top_delayed_stations, "line_direction_delay": line_direction_delay}
