"""Streams equal their batch counterparts, survive restarts and treat late rows as designed."""

from __future__ import annotations

import datetime as dt
import os
import time


from railpulse.operators import metrics
from railpulse.operators.departures import departures_to_trips
from railpulse.schemas import ETD_SNAPSHOT, TRIPS
from railpulse.sources.sinks import latest_version, read_trips, version_path
from railpulse.streaming import jobs as streams
from tests.fixtures import EDGE_SNAPSHOTS
from tests.tripdata import trips


def _write_file(df, folder, name, order):
    path = os.path.join(folder, name)
    df.coalesce(1).write.mode("overwrite").parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.rename(os.path.join(path + ".tmp", part), path)
    stamp = time.time() - 1000 + order
    os.utime(path, (stamp, stamp))


def _run(query):
    query.awaitTermination(300)
    assert not query.isActive
    assert query.exception() is None


def test_stream_trips_restart_adds_only_new_polls(spark, tmp_path):
    src, sink, cp = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "cp")
    os.makedirs(src)
    snaps = spark.createDataFrame([(s["ingested_at"], s["feed_type"], s["payload"]) for s in EDGE_SNAPSHOTS[:1]],
                                  ETD_SNAPSHOT)
    more = spark.createDataFrame([(s["ingested_at"], s["feed_type"], s["payload"]) for s in EDGE_SNAPSHOTS[1:2]],
                                 ETD_SNAPSHOT)
    _write_file(snaps, src, "a.parquet", 1)
    _run(streams.stream_trips(spark, streams.read_stream(spark, src, ETD_SNAPSHOT), sink, cp, "availableNow"))
    assert read_trips(spark, sink).count() == 9
    _write_file(more, src, "b.parquet", 2)
    _run(streams.stream_trips(spark, streams.read_stream(spark, src, ETD_SNAPSHOT), sink, cp, "availableNow"))
    result = read_trips(spark, sink)
    assert result.count() == 10
    batch = departures_to_trips(snaps.unionByName(more))
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_stream_trips_writes_a_date_in_bounded_parts(spark, tmp_path):
    """Many polls of one day in one file are sorted and written by several tasks."""
    src, sink = str(tmp_path / "src"), str(tmp_path / "sink")
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    os.makedirs(src)
    first = EDGE_SNAPSHOTS[0]
    times = [f"2024-03-04T{i // 60:02}:{i % 60:02}:00" for i in range(1000)]
    polls = spark.createDataFrame([(at, first["feed_type"], first["payload"]) for at in times], ETD_SNAPSHOT)
    _write_file(polls, src, "a.parquet", 1)
    for size in sizes:
        spark.conf.set(size, "4k")
    try:
        _run(streams.stream_trips(spark, streams.read_stream(spark, src, ETD_SNAPSHOT), sink, str(tmp_path / "cp"), "availableNow"))
    finally:
        for size in sizes:
            spark.conf.unset(size)
    written = read_trips(spark, sink)
    assert written.count() == 9000
    assert len(written.inputFiles()) > written.select("ingestion_date").distinct().count()


def test_stream_line_summary_equals_batch(spark, tmp_path):
    src, root, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    os.makedirs(src)
    first = trips(spark, [{"line": "RED", "delay": 10}, {"line": None, "delay": None}])
    second = trips(spark, [{"line": "RED", "delay": 300}, {"line": "BLUE", "delay": 0}])
    _write_file(first, src, "a.parquet", 1)
    _run(streams.stream_line_summary(spark, streams.read_stream(spark, src, TRIPS), root, cp, "availableNow"))
    _write_file(second, src, "b.parquet", 2)
    _run(streams.stream_line_summary(spark, streams.read_stream(spark, src, TRIPS), root, cp, "availableNow"))
    got = spark.read.parquet(version_path(root, latest_version(spark, root)))
    want = metrics.line_delay_summary(first.unionByName(second))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_windowed_stream_drops_only_late_rows(spark, tmp_path):
    src, sink, cp = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "cp")
    os.makedirs(src)
    day = dt.datetime(2024, 3, 4)
    times = [(10, 0), (10, 50), (10, 55), (10, 5)]
    frames = [trips(spark, [{"ts": day.replace(hour=h, minute=m), "delay": 60}]) for h, m in times]
    for i, frame in enumerate(frames):
        _write_file(frame, src, f"p{i}.parquet", i)
    stream = streams.read_stream(spark, src, TRIPS, max_files_per_trigger=1)
    _run(streams.stream_windowed_line_summary(spark, stream, sink, cp, "availableNow"))
    got = {r.window_start: r.total_trains for r in spark.read.parquet(sink).collect()}
    assert got == {day.replace(hour=10): 1}
    # A restart on the same checkpoint re-emits nothing.
    restarted = streams.read_stream(spark, src, TRIPS, max_files_per_trigger=1)
    _run(streams.stream_windowed_line_summary(spark, restarted, sink, cp, "availableNow"))
    assert spark.read.parquet(sink).count() == 1
    batch = {r.window_start: r.total_trains
             for r in metrics.windowed_line_summary(frames[0].unionByName(frames[3])).collect()}
    assert batch == {day.replace(hour=10): 2}


def test_stream_advisory_latest_ignores_late_poll(spark, tmp_path):
    from railpulse.schemas import BSA_SNAPSHOT
    src, root, cp = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "cp")
    os.makedirs(src)

    def poll(at, desc):
        item = {"@id": "7", "station": "ALDR", "type": "DELAY", "description": {"#cdata-section": desc},
                "sms_text": {"#cdata-section": "s"}, "posted": None, "expires": None}
        return spark.createDataFrame([(at, "bsa", {"root": {"date": None, "time": None, "bsa": [item]}})],
                                     BSA_SNAPSHOT)
    _write_file(poll("2024-03-05T01:00:00+00:00", "newer"), src, "a.parquet", 1)
    _write_file(poll("2024-03-05T00:00:00+00:00", "older"), src, "b.parquet", 2)
    stream = streams.read_stream(spark, src, BSA_SNAPSHOT, max_files_per_trigger=1)
    _run(streams.stream_advisory_latest(spark, stream, root, cp, "availableNow"))
    table = spark.read.parquet(version_path(root, latest_version(spark, root))).collect()
    assert [(r.advisory_id, r.description) for r in table] == [("7", "newer")]


def test_validation_stream_restart_repeats_nothing(spark, tmp_path):
    from railpulse.schemas import POLL_RESPONSE
    src, ok, bad, cp = (str(tmp_path / n) for n in ("src", "ok", "bad", "cp"))
    os.makedirs(src)
    # Responses made up for the test: one valid, one truncated body.
    first = spark.createDataFrame([(1, "2025-10-20T07:15:27Z", "etd", 200, '{"root": {}}'),
                                   (2, "2025-10-20T07:15:27Z", "etd", 200, '{"root": ')], POLL_RESPONSE)
    second = spark.createDataFrame([(3, "yesterday", "bsa", 200, '{"root": {}}')], POLL_RESPONSE)
    _write_file(first, src, "a.parquet", 1)
    _run(streams.stream_validate_responses(spark, streams.read_stream(spark, src, POLL_RESPONSE),
                                           ok, bad, cp, "availableNow"))
    _write_file(second, src, "b.parquet", 2)
    _run(streams.stream_validate_responses(spark, streams.read_stream(spark, src, POLL_RESPONSE),
                                           ok, bad, cp, "availableNow"))
    _run(streams.stream_validate_responses(spark, streams.read_stream(spark, src, POLL_RESPONSE),
                                           ok, bad, cp, "availableNow"))
    assert sorted(r.response_id for r in spark.read.parquet(ok).collect()) == [1]
    rejected = {r.response_id: r.reject_reason for r in spark.read.parquet(bad).collect()}
    assert rejected == {2: "malformed", 3: "bad_timestamp"}


def test_station_board_keeps_the_latest_poll_whatever_the_order(spark, tmp_path):
    src, root, cp = (str(tmp_path / name) for name in ("src", "board", "cp"))
    os.makedirs(src)

    def poll(at, *delays, station="ALDR"):
        estimates = [{"minutes": "5", "delay": delay} for delay in delays]
        payload = {"root": {"station": [{"abbr": station, "etd": [{"abbreviation": "HRBR", "estimate": estimates}]}]}}
        return spark.createDataFrame([(f"2024-03-05T{at}:00+00:00", "etd", payload)], ETD_SNAPSHOT)

    def board():
        source = streams.read_stream(spark, src, ETD_SNAPSHOT, max_files_per_trigger=1)
        _run(streams.stream_station_board(spark, source, root, cp, "availableNow"))
        return sorted((row.station_abbr, row.delay_seconds, row.estimate_pos) for row in streams.station_board(spark, root).collect())

    _write_file(poll("01:00", "10", "20"), src, "a.parquet", 1)
    _write_file(poll("00:30", "99").unionByName(poll("00:30", "7", station="BRCH")), src, "b.parquet", 2)
    assert board() == [("ALDR", 10, 0), ("ALDR", 20, 1), ("BRCH", 7, 0)]
    # after a restart: a poll stored twice, a poll at the same instant, and a newer one without departures
    _write_file(poll("01:00", "10", "20").unionByName(poll("01:00", "30")), src, "c.parquet", 3)
    _write_file(poll("02:00", station="BRCH"), src, "d.parquet", 4)
    _write_file(poll("01:30", "8", station="BRCH"), src, "e.parquet", 5)
    assert board() == [("ALDR", 10, 0), ("ALDR", 20, 1), ("ALDR", 30, 0)]


def test_live_advisory_delays_follow_revised_notices_and_late_trips(spark, tmp_path):
    from railpulse.schemas import BSA_SNAPSHOT
    src, cp, notices, counts = (str(tmp_path / name) for name in ("src", "cp", "notices", "counts"))
    os.makedirs(src + "/bsa")
    os.makedirs(src + "/trips")

    def poll(at, expires):
        item = {"@id": "7", "station": "ALDR", "type": "DELAY", "description": {"#cdata-section": "d"}, "sms_text": None,
                "posted": "Mon Mar 04 2024 02:00 AM PST", "expires": expires}
        return spark.createDataFrame([(at, "bsa", {"root": {"date": None, "time": None, "bsa": [item]}})], BSA_SNAPSHOT)

    def result():
        _run(streams.stream_poll_delays(spark, streams.read_stream(spark, src + "/trips", TRIPS), counts, cp + "/c", "availableNow"))
        polls = streams.read_stream(spark, src + "/bsa", BSA_SNAPSHOT)
        _run(streams.stream_advisory_latest(spark, polls, notices, cp + "/n", "availableNow"))
        return [tuple(row) for row in streams.live_advisory_delays(spark, notices, counts).collect()]

    # in force from 10:00 UTC; the trips come first
    _write_file(trips(spark, [{"ts": 0, "delay": 200}, {"ts": 50, "delay": None}, {"ts": 90, "delay": 40}]), src + "/trips", "a.parquet", 1)
    _write_file(poll("2024-03-04T10:20:00+00:00", "Mon Mar 04 2024 03:00 AM PST"), src + "/bsa", "a.parquet", 1)
    assert result() == [("7", "ALDR", 2, 1, 200.0)]
    _write_file(trips(spark, [{"ts": 5, "delay": 100}, {"ts": 5, "station": "BRCH"}]), src + "/trips", "b.parquet", 2)
    _write_file(poll("2024-03-04T11:30:00+00:00", None), src + "/bsa", "b.parquet", 2)
    assert result() == [("7", "ALDR", 4, 1, 340 / 3)]
    assert result() == [("7", "ALDR", 4, 1, 340 / 3)]
