"""CSV extract, response validation, staging and table replacement."""

from __future__ import annotations

import os

import pytest

from railpulse.operators.departures import departures_to_trips
from railpulse.plans import jobs, queries
from railpulse.schemas import POLL_RESPONSE, TRIP_COLUMNS
from railpulse.sources import extract, responses, tables
from railpulse.sources.sinks import latest_version, read_trips, replace_catalog_table, replace_table, version_path
from railpulse.sources.snapshots import land_snapshots, read_snapshots
from tests.conftest import data_root
from tests.fixtures import write_snapshot_files

HEADER = ",".join(TRIP_COLUMNS)
GOOD = '2025-10-20T07:15:27.185100+00:00,"Birch, ""Old"" Town",BRCH,Harbor,HRBR,5,0,1,North,BLUE,9,0.0,No,On Time,2025-10-20,7'


def _lines(spark, lines):
    rows = [("part-0.csv", i + 1, line) for i, line in enumerate([HEADER] + lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_quoted_fields_and_null_tokens(spark):
    nulls = "2025-10-20T07:15:27+00:00,NULL,null,,Null,5,0,1,North,BLUE,9,0.0,No,On Time,2025-10-20,7"
    loaded = extract.load_extract(_lines(spark, [GOOD, nulls, ""])).collect()
    assert len(loaded) == 2
    by_abbr = {r.station_abbr: r for r in loaded}
    assert by_abbr["BRCH"].station_name == 'Birch, "Old" Town'
    odd = by_abbr[None]
    assert (odd.station_name, odd.destination, odd.destination_abbr) == (None, None, "Null")


def test_rejects_have_reasons(spark):
    bad_value = GOOD.replace(",5,0,1,", ",5,abc,1,")
    short = ",".join(GOOD.split(",")[:15])
    lines = [GOOD, bad_value, short, GOOD + ",extra"]
    rejects = {r.line_no: r.reason for r in extract.extract_rejects(_lines(spark, lines)).collect()}
    assert rejects == {3: "bad_value", 4: "field_count", 5: "field_count"}
    assert extract.load_extract(_lines(spark, lines)).count() == 1


def test_csv_round_trip_keeps_values(spark, tmp_path):
    folder = write_snapshot_files(str(tmp_path / "staged"))
    trips = departures_to_trips(read_snapshots(spark, f"{folder}/*/*.json", multiline=True))
    extract.export_csv(trips, str(tmp_path / "csv"), compression="gzip")
    rows, rejects = extract.load_csv(spark, str(tmp_path / "csv"))
    assert rejects.count() == 0
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(map(tuple, trips.collect()), key=str)


def test_replace_table_keeps_table_when_input_is_missing(spark, tmp_path):
    folder = write_snapshot_files(str(tmp_path / "staged"))
    trips = departures_to_trips(read_snapshots(spark, f"{folder}/*/*.json", multiline=True))
    table = str(tmp_path / "table")
    replace_table(spark, trips.limit(3), table)
    assert replace_table(spark, trips, table).count() == 10
    assert read_trips(spark, version_path(table, latest_version(spark, table))).count() == 10
    with pytest.raises(Exception):
        jobs.warehouse_load_files(spark, str(tmp_path / "missing"), table, str(tmp_path / "out"))
    assert read_trips(spark, version_path(table, latest_version(spark, table))).count() == 10


def test_catalog_table_points_to_its_latest_version(spark, tmp_path):
    for rows in ([(1, "a")], [(2, "b"), (3, None)]):
        table = replace_catalog_table(spark, spark.createDataFrame(rows, "n int, t string"), "replaced.pairs", str(tmp_path / "t"))
        assert sorted(map(tuple, table.collect())) == rows


def test_rejected_responses_are_kept_with_their_reason(spark, tmp_path):
    rows = spark.createDataFrame([row[:5] for row in RESPONSES], POLL_RESPONSE)
    checked = jobs.validate_snapshots_job(spark, rows, str(tmp_path / "out"))
    reasons = {row[0]: row[5] for row in RESPONSES}
    assert {row["response_id"]: row["reject_reason"] for row in checked.quarantine.collect()} == {
        number: reason for number, reason in reasons.items() if reason}
    assert checked.valid.exceptAll(rows).isEmpty() and checked.valid.count() == list(reasons.values()).count(None)


# Response bodies below are made up for the tests, including deliberately broken ones.
RESPONSES = [
    (1, "2025-10-20T07:15:27.185100+00:00", "etd", 200, '{"root": {"station": [{"abbr": "A", "etd": []}]}}', None),
    (2, "2025-10-20T07:15:27Z", "bsa", 200, '{"root": {}}', None),
    (3, "2025-10-20T07:15:27", "etd", 200, '{}', "missing_payload"),
    (4, "2025-10-20T07:15:27Z", "etd", 200, None, "missing_payload"),
    (5, "2025-10-20T07:15:27Z", "etd", 200, '{"root": {"station": [', "malformed"),
    (6, "2025-10-20T07:15:27Z", "etd", 503, "<html><body>Service Unavailable</body></html>", "malformed"),
    (7, "2025-10-20T07:15:27Z", "etd", 200, '{"root": {"station": {"abbr": "A"}}}', "malformed"),
    (8, "2025-10-20T07:15:27Z", "etd", 200,
     '{"root": {"station": [{"etd": [{"estimate": {"minutes": "1"}}]}]}}', "malformed"),
    (9, "yesterday", "etd", 200, '{"root": {}}', "bad_timestamp"),
    (10, None, "etd", 200, '{"root": {}}', "bad_timestamp"),
    (11, "2025-10-20T07:15:27Z", "xyz", 200, '{"root": {}}', "unknown_feed"),
    (12, "2025-10-20T07:15:27Z", "ETD", 200, '{"root": {}}', "unknown_feed"),
    (13, "2025-10-20T07:15:27Z", None, 200, '{"root": {}}', "unknown_feed"),
    (14, "2025-10-20T07:15:27Z", "etd", 200, "[1, 2]", "malformed"),
]


@pytest.fixture()
def response_df(spark):
    return spark.createDataFrame([r[:5] for r in RESPONSES],
                                 "response_id bigint, requested_at string, feed_type string, "
                                 "http_status int, body string")


def test_validation_reasons(response_df):
    got = {r.response_id: r.reject_reason for r in responses.validate_responses(response_df).collect()}
    assert got == {r[0]: r[5] for r in RESPONSES}


def test_envelopes_keep_only_usable_responses(spark, response_df, tmp_path):
    env = jobs.ingest_responses_job(spark, response_df, str(tmp_path / "staging"))
    kept = {r.response_id: r for r in env.collect()}
    assert set(kept) == {1, 2, 7, 8}
    assert kept[1].ingested_at == "2025-10-20T07:15:27.185100+00:00"
    assert kept[2].path == "2025-10-20/bsa_071527.json"
    staged = read_snapshots(spark, str(tmp_path / "staging"))
    assert staged.count() == 4
    assert {r.feed_type for r in staged.collect()} == {"etd", "bsa"}


def test_landing_appends(spark, tmp_path):
    env = spark.createDataFrame(
        [("2024-03-05T00:00:00+00:00", "etd", '{"root": {"station": []}}', "2024-03-05")],
        "ingested_at string, feed_type string, payload string, ingestion_date string")
    land_snapshots(env, str(tmp_path))
    land_snapshots(env, str(tmp_path))
    assert read_snapshots(spark, str(tmp_path)).count() == 2
    assert os.path.isdir(tmp_path / "ingestion_date=2024-03-05" / "feed_type=etd")


def test_schema_paths_report_nested_fields(spark, response_df):
    merged = responses.merged_body_schema(response_df).first()[0]
    assert merged.startswith("OBJECT<")
    data_type = spark.createDataFrame([], f"v {merged.replace('OBJECT<', 'STRUCT<')}").schema[0].dataType
    paths = dict(responses.schema_paths(data_type))
    assert paths["root"] == "object"
    # station arrives both as an array and as an object: reported as drift.
    assert paths["root.station"] == "variant"


def test_schema_paths_of_consistent_bodies(spark):
    # Bodies made up for the test; all share one shape.
    bodies = spark.createDataFrame(
        [('{"root": {"station": [{"abbr": "A", "etd": [{"estimate": [{"minutes": "1"}]}]}]}}',)],
        "body string")
    merged = responses.merged_body_schema(bodies).first()[0]
    data_type = spark.createDataFrame([], f"v {merged.replace('OBJECT<', 'STRUCT<')}").schema[0].dataType
    paths = dict(responses.schema_paths(data_type))
    assert paths["root.station"] == "array<object>"
    assert paths["root.station[].etd[].estimate[].minutes"] == "string"


def test_staged_snapshot_counts_null_date(spark):
    from railpulse.operators.quality import staged_snapshot_counts
    snaps = spark.createDataFrame([("2024-03-05T00:00:00+00:00", "etd"), ("bad", "etd"),
                                   ("2024-03-05T00:00:00+00:00", "etd")],
                                  "ingested_at string, feed_type string")
    rows = {(r.ingestion_date, r.feed_type): r.snapshots for r in staged_snapshot_counts(snaps).collect()}
    assert sum(rows.values()) == 3 and rows[(None, "etd")] == 1


def test_field_type_report_counts_each_shape(spark, response_df):
    report = {(r.field_path, r.data_type): r.bodies
              for r in responses.field_type_report(spark, response_df).collect()}
    assert report[("root.station", "array<object>")] == 2
    assert report[("root.station", "object")] == 1
    assert report[("root", "object")] == 9


def test_staged_snapshot_validation_and_schema(spark, tmp_path):
    import json
    from railpulse.sources.snapshots import infer_staged_schema, validate_snapshot_records
    folder = tmp_path / "staged"
    folder.mkdir()
    # Snapshot documents made up for the test, one of them with an object
    # where the station array belongs.
    docs = [
        {"ingested_at": "2024-03-05T00:00:00+00:00", "feed_type": "etd", "payload": {"root": {"station": []}}},
        {"ingested_at": "yesterday", "feed_type": "etd", "payload": {"root": {"station": []}}},
        {"ingested_at": "2024-03-05T00:00:00+00:00", "feed_type": "xyz", "payload": {"root": {}}},
        {"ingested_at": "2024-03-05T00:00:00+00:00", "feed_type": "etd"},
        {"ingested_at": "2024-03-05T00:00:00+00:00", "feed_type": "etd",
         "payload": {"root": {"station": {"abbr": "A"}}}},
    ]
    (folder / "part.json").write_text("\n".join(json.dumps(d) for d in docs) + "\n")
    snaps = read_snapshots(spark, str(folder))
    reasons = [r.reject_reason for r in validate_snapshot_records(snaps).orderBy("ingested_at").collect()]
    assert sorted(reasons, key=str) == sorted([None, "bad_timestamp", "unknown_feed", "missing_payload",
                                               "malformed"], key=str)
    paths = dict((r.field_path, r.data_type) for r in infer_staged_schema(spark, str(folder)).collect())
    assert paths["payload.root"] == "object"


def test_null_tokens_and_display_labels(spark):
    from railpulse.operators.metrics import display_columns
    df = spark.createDataFrame([("NULL", "null", "", "Null", 1)], "a string, b string, c string, d string, n int")
    row = extract.normalize_nulls(df).first()
    assert (row.a, row.b, row.c, row.d, row.n) == (None, None, None, "Null", 1)
    labelled = display_columns(spark.createDataFrame([(1, 2)], "minutes_to_departure int, delay_seconds int"))
    assert labelled.columns == ["Departs In (min)", "Delay (sec)"]


def test_empty_payloads_dropped(spark, response_df):
    kept = {r.response_id for r in responses.drop_empty_payloads(response_df).collect()}
    assert 3 not in kept and 4 not in kept and 5 not in kept and 2 in kept


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_exported_extract_reads_back_as_the_whole_trip_log(spark, table_set):
    folder = os.path.join(data_root(), table_set)
    trip_log = tables.trip_log(spark, folder)
    back = queries.export_trips_csv(spark, folder)
    assert back.columns == trip_log.columns
    assert back.count() == trip_log.count()
    assert back.exceptAll(trip_log).count() == 0
    assert trip_log.exceptAll(back).count() == 0
