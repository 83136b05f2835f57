"""Departure flattening, classification and the dashboard datasets on the edge fixture."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railpulse.operators import metrics
from railpulse.operators.departures import departures_to_trips, select_feed
from railpulse.sources.snapshots import read_snapshots
from tests.fixtures import EDGE_TRIPS, write_snapshot_files


@pytest.fixture(scope="module")
def edge_trips(spark, tmp_path_factory):
    folder = write_snapshot_files(str(tmp_path_factory.mktemp("staged")))
    snapshots = read_snapshots(spark, f"{folder}/*/*.json", multiline=True)
    return departures_to_trips(select_feed(snapshots, "etd")).persist()


def test_edge_trips_rows(edge_trips):
    got = [(r.station_abbr, r.line_color, r.minutes_to_departure, r.delay_seconds, r.train_cars,
            r.delay_minutes, r.is_delayed, r.delay_category) for r in edge_trips.collect()]
    assert sorted(got, key=str) == sorted(EDGE_TRIPS, key=str)


def test_edge_trips_dates_and_hours(edge_trips):
    pairs = sorted((r.ingestion_date, r.ingestion_hour) for r in edge_trips.collect())
    assert pairs == [(dt.date(2024, 3, 4), 23)] * 9 + [(dt.date(2024, 3, 5), 0)]


def test_edge_names_keep_comma_and_quotes(edge_trips):
    names = {r.station_name for r in edge_trips.select("station_name").distinct().collect()}
    assert names == {"Alder", 'Birch, "Old" Town'}


def test_line_delay_summary(edge_trips):
    rows = [tuple(r) for r in metrics.line_delay_summary(edge_trips).collect()]
    assert rows == [("BLUE", 2, 2, 300.5, 301), ("RED", 2, 1, 180.5, 301),
                    ("GREEN", 5, 1, 56.3, 121), (None, 1, 0, 1.0, 1)]


def test_line_stats_rounds_ties_to_even(edge_trips):
    rows = {r.line_color: r for r in metrics.line_stats(edge_trips).collect()}
    assert None not in rows
    assert rows["GREEN"].avg_delay == 56.2


def test_system_kpis(edge_trips):
    k = metrics.system_kpis(edge_trips).first()
    assert (k.total_trains, k.delayed_trains, k.delayed_pct, k.avg_delay, k.worst_delay,
            k.worst_delay_line) == (10, 4, 40.0, 132.0, 301, "BLUE")


def test_kpi_captions(edge_trips):
    c = metrics.kpi_captions(edge_trips).first()
    assert tuple(c) == ("40.0% of all trains", "301 sec", "BLUE line")


def test_category_counts_and_share(edge_trips):
    counts = {r.category: r["count"] for r in metrics.category_counts(edge_trips).collect()}
    assert counts == {"Minor": 4, "Severe": 3, "Moderate": 2, "On Time": 1}
    shares = {r.category: r.share_pct for r in metrics.category_share(edge_trips).collect()}
    assert shares["Minor"] == pytest.approx(40.0)
    assert sum(shares.values()) == pytest.approx(100.0)


def test_top_delayed_stations(edge_trips):
    rows = [tuple(r) for r in metrics.top_delayed_stations(edge_trips).collect()]
    assert rows == [(1, "Alder", 150.3), (2, 'Birch, "Old" Town', 95.3)]


def test_delayed_board_and_current_board(edge_trips):
    board = metrics.delayed_board(edge_trips).orderBy("position").collect()
    assert [r.delay_seconds for r in board] == [301, 301, 300, 121]
    assert [r.position for r in board] == [1, 2, 3, 4]
    assert board[0].station_name == "Alder"
    assert metrics.current_delayed_board(edge_trips).count() == 0


def test_top_delayed_trains_ties(edge_trips):
    rows = metrics.top_delayed_trains(edge_trips, 2).collect()
    assert [(r.position, r.station_name, r.line_color) for r in rows] == [
        (1, "Alder", "BLUE"), (2, 'Birch, "Old" Town', "RED")]


def test_empty_input_gives_typed_empty_results(spark, tmp_path):
    snapshots = read_snapshots(spark, str(tmp_path))
    trips = departures_to_trips(select_feed(snapshots, "etd"))
    assert trips.count() == 0
    assert len(trips.columns) == 16
    k = metrics.system_kpis(trips).first()
    assert (k.total_trains, k.delayed_trains, k.delayed_pct, k.avg_delay, k.worst_delay) == (0, 0, None, None, None)


def test_advisory_only_input_gives_no_trips(spark, tmp_path):
    from tests.fixtures import EDGE_SNAPSHOTS
    folder = write_snapshot_files(str(tmp_path), EDGE_SNAPSHOTS[2:])
    snapshots = read_snapshots(spark, f"{folder}/*/*.json", multiline=True)
    assert departures_to_trips(select_feed(snapshots, "etd")).count() == 0


def test_repeated_snapshot_repeats_rows(spark, tmp_path):
    from tests.fixtures import EDGE_SNAPSHOTS
    folder = write_snapshot_files(str(tmp_path), [EDGE_SNAPSHOTS[1], EDGE_SNAPSHOTS[1]])
    snapshots = read_snapshots(spark, f"{folder}/*/*.json", multiline=True)
    assert departures_to_trips(snapshots).count() == 2


def test_no_python_evaluation_in_plans(edge_trips):
    plan = edge_trips.select(F.col("delay_category"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lenient_integers(spark):
    from railpulse.functions.parsing import lenient_int, parse_minutes
    values = [" 4 ", "10 ", "1.5", "-16", "+3", "1.", ".5", "abc", "", None, "Leaving", "leaving",
              "99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(lenient_int(F.col("v")), parse_minutes(F.col("v"))).collect()]
    assert [g[0] for g in got] == [4, 10, 1, -16, 3, None, None, None, None, None, None, None, None]
    assert got[values.index("Leaving")][1] == 0 and got[values.index("leaving")][1] is None
