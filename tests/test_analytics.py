"""Analytic operators checked against hand-worked values or brute force."""

from __future__ import annotations

import datetime as dt
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from railpulse.operators import forecast, metrics, windows
from tests.tripdata import BASE, trips


def test_z_score_flags_one_outlier(spark):
    df = trips(spark, [{"delay": 0} for _ in range(10)] + [{"delay": 110}])
    rows = windows.delay_anomalies(df).collect()
    flagged = [r for r in rows if r.is_anomaly]
    assert len(flagged) == 1
    assert flagged[0].z_score == pytest.approx(3.0151, abs=1e-4)


def test_z_score_null_for_constant_single_and_null(spark):
    df = trips(spark, [{"line": "RED", "delay": 5}, {"line": "RED", "delay": 5},
                       {"line": "BLUE", "delay": 7}, {"line": None, "delay": None},
                       {"line": None, "delay": 3}])
    rows = windows.delay_anomalies(df).collect()
    assert all(r.z_score is None and r.is_anomaly is False for r in rows)
    assert len(rows) == 5


def _brute_rolling(points):
    out = {}
    for line, t, _ in points:
        window = [d for l2, t2, d in points if l2 == line and t - dt.timedelta(minutes=60) < t2 <= t]
        vals = [d for d in window if d is not None]
        out[(line, t)] = (len(window), sum(vals) / len(vals) if vals else None)
    return out


def test_rolling_mean_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [{"ts": rnd.choice(range(0, 600, 5)), "line": rnd.choice(["RED", "BLUE"]),
             "delay": rnd.choice([None, 0, 30, 200, 400])} for _ in range(300)]
    rows.append({"ts": 60, "line": "RED", "delay": 10})
    rows.append({"ts": 0, "line": "RED", "delay": 20})
    df = trips(spark, rows)
    got = {(r.line_color, r.ingested_at): (r.rows_in_window, r.rolling_avg_delay)
           for r in windows.rolling_line_delay(df).collect()}
    points = [(r["line"], BASE + dt.timedelta(minutes=r["ts"]), r["delay"]) for r in rows]
    want = _brute_rolling(points)
    assert set(got) == set(want)
    for key, (n, avg) in want.items():
        assert got[key][0] == n
        assert (got[key][1] is None and avg is None) or got[key][1] == pytest.approx(avg)


@pytest.mark.parametrize("minutes", [20, 60, 150])
def test_rolling_mean_over_windows_of_any_length(spark, minutes):
    polls = [0, 19, 20, 21, 59, 60, 61, 80, 120, 149, 150, 151, 400]
    found = windows.rolling_line_delay(trips(spark, [{"ts": ts, "delay": ts} for ts in polls]), minutes).collect()
    for row in found:
        at = (row.ingested_at - BASE).total_seconds() / 60
        inside = [ts for ts in polls if at - minutes < ts <= at]
        assert (row.rows_in_window, row.rolling_avg_delay) == (len(inside), pytest.approx(sum(inside) / len(inside)))
    assert len(found) == len(polls)


def test_rolling_mean_with_missing_values_and_repeated_rows(spark):
    """Rows without a line are left out, and those without a time form a window of their own."""
    table = trips(spark, [{"ts": 0, "delay": None}, {"ts": 70, "delay": 10}, {"ts": 70, "delay": 10}, {"ts": 80, "delay": None},
                          {"ts": 80, "line": None}])
    timeless = trips(spark, [{"delay": 4}, {"delay": 6}]).withColumn("ingested_at", F.lit(None).cast("timestamp"))
    found = windows.rolling_line_delay(table.unionByName(timeless)).orderBy("ingested_at").collect()
    assert [tuple(row) for row in found] == [
        ("RED", None, 2, 5), *[("RED", BASE + dt.timedelta(minutes=at), rows, mean) for at, rows, mean in [(0, 1, None), (70, 2, 10), (80, 3, 10)]]]
    assert windows.rolling_line_delay(table.limit(0)).collect() == []


def test_rolling_mean_shuffles_only_what_it_sums_up(spark, capsys):
    """Line, time and stretch with three figures."""
    windows.rolling_line_delay(trips(spark, [{}])).explain("formatted")
    shuffled = re.findall(r"Exchange\nInput \[(\d+)\]", capsys.readouterr().out)
    assert len(shuffled) == 2 and max(map(int, shuffled)) == 6


def test_rolling_mean_takes_little_time_with_very_many_polls(spark):
    """A mean that goes over its whole window again for every poll takes minutes here."""
    polls = spark.range(150_000).selectExpr(
        "'RED' AS line_color", "timestamp_micros(id * 24000) AS ingested_at", "CAST(id % 7 AS int) AS delay_seconds")
    began = time.monotonic()
    last = windows.rolling_line_delay(polls).orderBy("ingested_at", ascending=False).first()
    assert last.rows_in_window == 150_000 and time.monotonic() - began < 30


def test_incidents_are_maximal_delayed_runs(spark):
    delays = [0, 200, 300, 0, 500, 0, 0, 130]
    df = trips(spark, [{"ts": 5 * i, "delay": d} for i, d in enumerate(delays)]
               + [{"ts": 5, "delay": 0}])
    got = sorted((r.start_at, r.end_at, r.polls, r.max_delay) for r in windows.delay_incidents(df).collect())
    t = lambda i: BASE + dt.timedelta(minutes=5 * i)
    assert got == [(t(1), t(2), 2, 300), (t(4), t(4), 1, 500), (t(7), t(7), 1, 130)]


def test_station_name_history_periods(spark):
    df = trips(spark, [{"ts": 0, "name": "Old"}, {"ts": 5, "name": "Old"}, {"ts": 10, "name": "New"},
                       {"ts": 15, "name": "Old"}, {"ts": 20, "name": "Old"}])
    got = sorted(((r.station_name, r.valid_from, r.valid_to, r.is_current)
                  for r in windows.station_name_history(df).collect()), key=lambda x: x[1])
    t = lambda m: BASE + dt.timedelta(minutes=m)
    assert got == sorted([("Old", t(0), t(10), False), ("New", t(10), t(15), False),
                          ("Old", t(15), None, True)], key=lambda x: x[1])


def test_digest_picks_worst_and_best(spark):
    df = trips(spark, [{"ts": 1, "line": "RED", "delay": 400, "name": "Birch"},
                       {"ts": 2, "line": "RED", "delay": 400, "name": "Alder"},
                       {"ts": 3, "line": "RED", "delay": 100, "name": None},
                       {"ts": 4, "line": "BLUE", "delay": 10},
                       {"ts": 40, "line": "BLUE", "delay": 50}])
    rows = sorted(windows.delay_digest(df).collect(), key=lambda r: r.window_start)
    assert len(rows) == 2
    first = rows[0]
    assert (first.worst_line, first.worst_avg_delay, first.worst_peak_delay, first.peak_station,
            first.worst_delayed, first.worst_total, first.best_line, first.best_delayed) == \
        ("RED", 300.0, 400, "Alder", 2, 3, "BLUE", 0)
    assert "RED" in first.commuter_update and "RED" in first.operations_alert and "RED" in first.tip
    assert rows[1].worst_line == rows[1].best_line == "BLUE"


def test_fitted_baseline_counts_flags(spark):
    before = [{"ts": dt.datetime(2025, 11, 3, 8, m), "delay": d} for m, d in enumerate([0, 10, 20, 10, 0, 10])]
    after = [{"ts": dt.datetime(2025, 11, 11, 8, 0), "delay": 500}, {"ts": dt.datetime(2025, 11, 11, 8, 1), "delay": 10}]
    rows = forecast.fitted_delay_baseline(trips(spark, before + after)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.line_color, r.ingestion_hour, r.train_rows, r.scored, r.flagged) == ("RED", 8, 6, 2, 1)


def test_forecast_matches_weighted_history(spark):
    means = [10, 20, 40, 80, 160]
    df = trips(spark, [{"ts": 30 * i + 1, "delay": m} for i, m in enumerate(means)])
    rows = sorted(forecast.delay_forecast(df, history=2, decay=0.5).collect(), key=lambda r: r.window_start)
    assert len(rows) == 5
    assert rows[0].forecast_avg_delay == pytest.approx(10)
    assert rows[1].forecast_avg_delay == pytest.approx((20 + 0.5 * 10) / 1.5)
    assert rows[1].actual_avg_delay == pytest.approx(40)
    assert rows[-1].actual_avg_delay is None
    assert rows[0].window_start == BASE + dt.timedelta(minutes=30)


def test_forecast_accuracy_scores_observed_windows(spark):
    means = [10, 20, 40]
    df = trips(spark, [{"ts": 30 * i + 1, "delay": m} for i, m in enumerate(means)])
    fc = forecast.delay_forecast(df, history=1)
    row = forecast.forecast_accuracy(fc).first()
    # With one window of history the forecast repeats the last mean, which is
    # the naive forecast too: errors 10 and 20 for both.
    assert row.windows_scored == 2
    assert row.forecast_mae == pytest.approx(15.0)
    assert row.naive_mae == pytest.approx(15.0)


def test_forecast_accuracy_scores_both_forecasts_on_the_same_windows(spark):
    # Windows 0, 1, 3 and 4 observed; window 2 has no rows.
    slots, means = [0, 1, 3, 4], [10, 20, 40, 60]
    df = trips(spark, [{"ts": 30 * s + 1, "delay": m} for s, m in zip(slots, means)])
    fc = forecast.delay_forecast(df, history=2, decay=0.5)
    by_start = {r.window_start: r for r in fc.collect()}
    after_gap = by_start[BASE + dt.timedelta(minutes=120)]
    assert after_gap.last_avg_delay == pytest.approx(40)
    assert after_gap.forecast_avg_delay == pytest.approx((40 + 0.25 * 20) / 1.25)
    row = forecast.forecast_accuracy(fc).first()
    # Scored: window 0 -> 1 and window 3 -> 4 (window 1 -> 2 has no actual).
    assert row.windows_scored == 2
    assert row.forecast_mae == pytest.approx((10 + (60 - 36)) / 2)
    assert row.naive_mae == pytest.approx((10 + 20) / 2)


def test_repeats_are_counted_without_moving_all_rows(spark):
    """However small a table must be to be sent to all tasks, rows without a copy stay where they are."""
    table = trips(spark, [{"ts": ts, "delay": delay} for ts, delay in [(0, 1), (0, 1), (0, 1), (0, None), (0, None), (5, 1)]]
                  + [{"ts": 1440, "minutes": None}, {"ts": 1440, "delay": None, "minutes": 0}])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counted = metrics.repeated_trip_rows(table)
        plan = counted._jdf.queryExecution().executedPlan().toString()
        found = sorted(map(tuple, counted.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert [row[1:] for row in found] == [(6, 3, 3), (2, 2, 0)]
    assert "BroadcastHashJoin" in plan
