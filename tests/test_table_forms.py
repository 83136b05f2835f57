"""Inputs in other forms than single well-behaved files: folders, long and odd texts, no rows."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from railpulse.functions.parsing import advisory_local_time, iso_utc_timestamp
from railpulse.operators import metrics
from railpulse.operators.departures import departures_to_trips
from railpulse.plans import queries
from railpulse.schemas import TRIPS
from railpulse.sources import extract, snapshots, tables


@pytest.fixture(scope="module")
def folder_tables(spark, tables_small, tmp_path_factory):
    """The same tables, each a folder of several part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("trip_log", "etd_snapshots", "bsa_snapshots", "poll_responses"):
        tables.read_table(spark, tables_small, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("stream, batch", [
    (queries.stream_trips, lambda spark, path: departures_to_trips(tables.etd_snapshots(spark, path))),
    (queries.stream_line_summary, queries.line_delay_summary),
    (queries.stream_validate_snapshots, lambda spark, path: queries.validate_snapshots(spark, path).select(
        "response_id", "reject_reason"))])
def test_streams_read_tables_stored_as_folders(spark, folder_tables, stream, batch):
    found, expected = stream(spark, folder_tables), batch(spark, folder_tables)
    found = found.select(*expected.columns)
    assert expected.count() > 0
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_long_quoted_field_loads(spark):
    name = '"' + "x, " * 70_000 + '"'
    fields = spark.createDataFrame([(f"a,{name},b",)], "line string").select(extract.tokenize(F.col("line")))
    assert fields.first()[0] == ["a", name, "b"]


def test_odd_names_survive_the_export(spark, workdir):
    moment = datetime(2025, 10, 20, 7, 15, 0, 123456)
    names = ["NULL", "null", "", None, "two\nlines", "two\r\nlines", 'say "hi", then', " edge "]
    rows = [(moment, name, None, *[None] * 13) for name in names]
    trips = spark.createDataFrame(rows, TRIPS).repartition(2)
    extract.export_csv(trips, f"{workdir}/out", compression="gzip")
    back = extract.read_export(spark, f"{workdir}/out")
    assert sorted(back.collect(), key=str) == sorted(trips.collect(), key=str)
    rows, rejects = extract.load_csv(spark, f"{workdir}/out")
    assert rejects.isEmpty() and sorted(rows.collect(), key=str) == sorted(trips.collect(), key=str)


def response(number, body, requested_at="2025-10-20T07:15Z", feed="etd", status=200):
    return number, requested_at, feed, status, body


BODY = """{"root": {"date": "10/20/2025", "station":
  [{"name": "Café", "abbr": "AAAA", "etd": [{"destination": "B", "abbreviation": "BBBB",\r\n
  "estimate": [{"minutes": "Leaving", "delay": "130", "color": "RED"}, {"minutes": "7"}]}]}]}}"""


def test_staged_responses_give_the_trips_of_their_bodies(spark, workdir):
    rows = [response(1, BODY), response(2, BODY), response(3, BODY + " trailing"), response(4, BODY + BODY),
            response(5, "{}"), response(6, BODY, feed="bsa"), response(7, BODY, status=500), response(8, None),
            response(9, BODY, requested_at="yesterday"), response(10, '{"root": {"station": null}}')]
    schema = "response_id long, requested_at string, feed_type string, http_status int, body string"
    path = f"{workdir}/tables"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/poll_responses.parquet")
    trips = queries.responses_to_trips_job(spark, path).collect()
    assert sorted((t.station_name, t.minutes_to_departure, t.delay_seconds, t.delay_category) for t in trips) == \
        [("Café", 0, 130, "Moderate")] * 2 + [("Café", 7, None, "Severe")] * 2
    reasons = {r.response_id: r.reject_reason for r in queries.validate_snapshots(spark, path).collect()}
    assert reasons[3] == reasons[4] == "malformed" and reasons[1] is None and reasons[9] == "bad_timestamp"


def test_missing_staging_root_is_an_error(spark, workdir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        snapshots.read_snapshots(spark, f"{workdir}/nothing")
    os.makedirs(f"{workdir}/empty")
    assert snapshots.read_snapshots(spark, f"{workdir}/empty").isEmpty()


@pytest.mark.parametrize("query", [queries.layered_models_build, queries.merge_fact_delays,
                                   queries.responses_to_trips_job, queries.train_run_linking,
                                   queries.delay_risk_model, queries.reprocess_dates_job, queries.dashboard_rollup_job,
                                   queries.scheduled_refresh_job, queries.stream_station_board,
                                   queries.stream_advisory_delays, queries.missed_connections])
def test_empty_tables_give_typed_empty_results(spark, tables_small, workdir, query):
    for name in ("etd_snapshots", "bsa_snapshots", "poll_responses", "trip_log", "network_trips", "line_stops"):
        tables.read_table(spark, tables_small, name).limit(0).write.parquet(f"{workdir}/{name}.parquet")
    found = query(spark, workdir)
    assert found.isEmpty() and [t for _, t in found.dtypes] == [t for _, t in query(spark, tables_small).dtypes]


def test_time_forms(spark):
    texts = ["Mon Oct 27 2025 09:42 PM PDT", " Mon Oct 27 2025 09:42 PM PDT", "Mon Oct 27 2025 9:42 PM PDT",
             "Mon Oct 27 2025 09:42 pm PDT", "Mon Oct 27 2025 09:42 PM EST"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is not None for r in frame.select(advisory_local_time(F.col("t"))).collect()] == [True] + [False] * 4
    times = spark.createDataFrame([("2025-10-20T07:15Z",), ("2025-10-20T07:15",), ("2025-10-20T00:15-07:00",)], "t string")
    assert {r[0] for r in times.select(F.unix_seconds(iso_utc_timestamp(F.col("t")))).collect()} == \
        {int(datetime(2025, 10, 20, 7, 15, tzinfo=timezone.utc).timestamp())}


def test_empty_codes_count_as_stations(spark):
    trips = spark.createDataFrame([("2025-10-20", "", "b"), ("2025-10-20", "a", "")],
                                  "ingestion_date string, station_abbr string, destination_abbr string")
    assert tuple(metrics.approx_distinct_stations_per_day(trips).first())[1:] == (2, 2)
