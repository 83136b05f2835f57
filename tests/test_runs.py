"""Train runs: made-up trains on a line of three stops, and the densely polled table as a whole."""

import duckdb
import pytest
from pyspark.sql import functions as F

from railpulse.operators import runs
from railpulse.plans import queries
from railpulse.plans.reference_sql import reference_sql
from tests.tripdata import trips

STOPS = [("AAAA", 1, 0), ("BBBB", 2, 10), ("CCCC", 3, 25), ("HRBR", 4, 40)]


@pytest.fixture()
def stops(spark):
    rows = [("RED", "North", "HRBR", *stop) for stop in STOPS] + [("RED", "South", "AAAA", "BBBB", 1, 0)]
    return spark.createDataFrame(rows, "line_color string, direction string, destination_abbr string, "
                                       "station_abbr string, stop_no int, minutes_from_start int")


def seen(start, late, polls):
    """A train due at ``start``, listed at every stop until it leaves; ``late`` has its minutes of delay by stop."""
    return [{"ts": poll, "station": station, "minutes": start + offset + late[no - 1] - poll, "delay": 60 * late[no - 1]}
            for poll in polls for station, no, offset in STOPS[:3] if start + offset + late[no - 1] >= poll]


def test_trains_are_linked_across_stations_and_polls(spark, stops):
    first, second = seen(0, (0, 3, 9), range(0, 40, 5)), seen(12, (0, 0, 1), range(0, 40, 5))
    odd = [{"station": "ZZZZ"}, {"minutes": None, "station": "AAAA"}, {"station": None}, {"line": "WHITE", "station": "AAAA"},
           {"line": None, "station": "AAAA"}, {"delay": None, "station": "AAAA"}]
    found = runs.train_runs(runs.linked_observations(trips(spark, first + first[:2] + second + odd), stops))
    rows = {row["start_at"].minute: row for row in found.collect()}
    assert {minute: (row["stations"], row["observations"], row["max_delay"]) for minute, row in rows.items()} == {
        0: (3, len(first) + 2, 540), 12: (3, len(second), 60)}
    assert tuple(runs.trains_per_line(found).first()) == ("RED", 2, len(first) + len(second) + 2, 1)


def test_a_break_is_longer_than_five_minutes(spark, stops):
    starts = [0, 290, 590, 591, 892, 1192]  # seconds
    table = trips(spark, [{"station": "AAAA", "ts": 0, "minutes": 30, "delay": 1800 - start} for start in starts])
    found = runs.train_runs(runs.linked_observations(table, stops)).orderBy("start_at").collect()
    assert [row["observations"] for row in found] == [4, 2]


def test_figures_per_train(spark, stops):
    table = trips(spark, seen(0, (0, 3, 9), range(0, 40, 5)) + seen(20, (0, 0, 1), range(0, 50, 5)))
    gaps = {row["station_abbr"]: (row["trains"], row["avg_gap"], row["max_gap"])
            for row in runs.service_gaps(table, stops).collect()}
    assert gaps == {"AAAA": (2, 20, 20), "BBBB": (2, 17, 17), "CCCC": (2, 12, 12)}
    gained = {(row["from_station"], row["to_station"]): (row["trains"], row["avg_gained"])
              for row in runs.segment_delays(table, stops).collect()}
    assert gained == {("AAAA", "BBBB"): (2, 90), ("BBBB", "CCCC"): (2, 210)}


def test_estimates_are_held_against_the_last_sighting(spark, stops):
    table = trips(spark, [{"station": "AAAA", "ts": ts, "minutes": minutes, "delay": delay} for ts, minutes, delay in
                          [(0, 10, 0), (0, 10, 0), (5, 7, 120), (8, 0, -120)]])
    found = {row["minutes_ahead"]: tuple(row)[2:] for row in runs.departure_estimate_accuracy(table, stops).collect()}
    assert found == {10: (2, 2, 2), 7: (1, 4, 1)}


def test_a_poll_lists_a_train_once_per_stop(spark, tables_small):
    linked = runs.linked_observations(*queries._network(spark, tables_small))
    times = linked.groupBy(*runs.RUN, "stop_no", "ingested_at").agg({"departs": "min", "*": "count"})
    distinct = linked.select(*runs.RUN, "stop_no", "ingested_at", "departs").distinct()
    assert times.count() == distinct.count() > 0


@pytest.fixture()
def far_out(spark, stops):
    """Two trains of two lines, last seen 40 minutes down their routes."""
    blue = stops.where("direction = 'North'").withColumn("line_color", F.lit("BLUE"))
    seen_at = [("RED", 40, 2), ("RED", 42, 0), ("BLUE", 50, 0)]
    return trips(spark, [{"station": "HRBR", "line": line, "ts": ts, "minutes": minutes} for line, ts, minutes in seen_at]
                 ), stops.unionByName(blue)


def test_estimates_far_down_a_route(far_out):
    assert [tuple(row) for row in runs.departure_estimate_accuracy(*far_out).collect()] == [("RED", 2, 1, 0, 0)]


def test_connections_far_down_a_route(far_out):
    found = runs.connections(*far_out).collect()
    assert [tuple(row) for row in found] == [("HRBR", "RED", "North", "BLUE", "North", 1, 0, 8)]


def test_connections_with_repeated_and_incomplete_rows(spark, far_out):
    """Rows that come twice count once, and made-up rows without a station, line, time or delay change nothing."""
    table, stops = far_out
    odd = trips(spark, [{"station": None}, {"station": "HRBR", "line": None}, {"station": "HRBR", "direction": None},
                        {"station": "HRBR", "minutes": None}, {"station": "HRBR", "delay": None}])
    found = runs.connections(table.unionByName(table).unionByName(odd), stops.unionByName(stops)).collect()
    assert [tuple(row) for row in found] == [("HRBR", "RED", "North", "BLUE", "North", 1, 0, 8)]
    assert runs.connections(odd, stops).collect() == []


def test_connections_shuffle_riders_once_for_each_order(far_out):
    """By plan and by departure; what is shuffled afterwards is summed up already."""
    plan = runs.connections(*far_out)._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffled = [below for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning(station_abbr" in line and "to_line" in line]
    assert len([below for below in shuffled if "HashAggregate" not in below]) == 2


def test_segments_far_down_a_route(spark, far_out):
    table, stops = far_out
    earlier = trips(spark, [{"station": "CCCC", "ts": 27, "minutes": 0, "delay": 60}])
    found = runs.segment_delays(table.unionByName(earlier), stops).collect()
    assert [tuple(row)[3:] for row in found] == [("CCCC", "HRBR", 1, -60)]


def test_gaps_far_down_a_route(far_out):
    found = {row["line_color"]: row["trains"] for row in runs.service_gaps(*far_out).collect()}
    assert found == {"RED": 1, "BLUE": 1}


def test_runs_far_down_a_route(far_out):
    found = runs.train_runs(runs.linked_observations(*far_out)).collect()
    assert {row["line_color"]: (row["start_at"].minute, row["observations"]) for row in found} == {"RED": (2, 2), "BLUE": (10, 1)}


def test_trains_are_counted_far_down_a_route(far_out):
    found = runs.trains_per_line(runs.train_runs(runs.linked_observations(*far_out))).collect()
    assert sorted(map(tuple, found)) == [("BLUE", 1, 1, 0), ("RED", 1, 2, 0)]
