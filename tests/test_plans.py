"""Physical-plan checks: pruning, top-k strategy and no Python evaluation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from railpulse.operators import metrics
from railpulse.plans import queries
from railpulse.sources import tables
from railpulse.sources.sinks import read_trips, write_clustered

LAZY_QUERIES = [
    "line_delay_summary", "system_kpis", "kpi_captions", "line_stats", "category_counts",
    "category_share", "station_avg_delay", "line_direction_delay", "line_color_codes",
    "category_by_line", "station_heatmap", "hourly_delay_profile", "delay_histogram",
    "daily_line_summary", "station_destination_summary", "windowed_line_summary",
    "line_delay_percentiles", "approx_distinct_stations_per_day", "top_delayed_trains",
    "top_delays_per_line", "rolling_line_delay", "delay_digest", "flatten_departures",
    "feed_clock_skew", "estimate_parse_failures", "staged_snapshot_counts", "flatten_advisories",
    "advisory_times", "validate_snapshots", "extract_rejects",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_evaluation(spark, tables_small, name):
    plan = _plan(getattr(queries, name)(spark, tables_small))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, tables_small):
    plan = _plan(metrics.line_delay_summary(tables.trip_log(spark, tables_small)))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "delay_seconds" in read and "line_color" in read and "is_delayed" in read
    assert "station_name" not in read and "platform" not in read


def test_top_k_avoids_a_full_sort(spark, tables_small):
    trips = tables.trip_log(spark, tables_small)
    head = trips.orderBy(F.col("delay_seconds").desc_nulls_last()).limit(5)
    assert "TakeOrderedAndProject" in _plan(head)
    per_line = _plan(metrics.top_delays_per_line(trips))
    assert "WindowGroupLimit" in per_line


def test_clustered_table_prunes_dates(spark, tables_small, workdir):
    path = os.path.join(workdir, "clustered")
    trips = tables.trip_log(spark, tables_small)
    write_clustered(trips, path)
    assert read_trips(spark, path).count() == trips.count()
    filtered = read_trips(spark, path).filter(F.col("ingestion_date") == F.lit("2025-10-21").cast("date"))
    plan = _plan(filtered)
    assert "PartitionFilters: [isnotnull(ingestion_date" in plan
    assert filtered.count() == trips.filter(F.col("ingestion_date") == F.lit("2025-10-21").cast("date")).count()
