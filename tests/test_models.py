"""Station dimension, delay fact and key-based merges."""

from __future__ import annotations

import os

import pytest

from railpulse.operators import models
from railpulse.operators.departures import departures_to_trips
from railpulse.plans import jobs, queries
from railpulse.sources.snapshots import read_snapshots
from railpulse.sources import tables
from tests.conftest import data_root
from tests.fixtures import EDGE_SNAPSHOTS, write_snapshot_files


def _renamed(snapshot, name):
    import copy
    snap = copy.deepcopy(snapshot)
    snap["ingested_at"] = "2024-03-05T00:10:00+00:00"
    snap["payload"]["root"]["station"][0]["name"] = name
    return snap


def test_dimension_takes_latest_name(spark, tmp_path):
    folder = write_snapshot_files(str(tmp_path), EDGE_SNAPSHOTS + [_renamed(EDGE_SNAPSHOTS[1], "Alder Park")])
    snaps = read_snapshots(spark, f"{folder}/*/*.json", multiline=True)
    dim = {r.station_abbr: r for r in models.dim_stations(models.stations_with_estimates(snaps)).collect()}
    assert set(dim) == {"ALDR", "BRCH"}
    assert dim["ALDR"].station_name == "Alder Park"
    fact = models.fact_delays(departures_to_trips(snaps, keep_position=True),
                              models.dim_stations(models.stations_with_estimates(snaps)))
    assert {r.station_name for r in fact.filter("station_abbr = 'ALDR'").collect()} == {"Alder Park"}


def test_fact_merge_never_doubles(spark, tmp_path):
    folder = write_snapshot_files(str(tmp_path / "s"), EDGE_SNAPSHOTS[:2] + EDGE_SNAPSHOTS[:1])
    snaps = read_snapshots(spark, f"{folder}/*/*.json", multiline=True)
    rows = departures_to_trips(snaps, keep_position=True).select(*models.MERGE_COLUMNS)
    assert rows.count() == 19
    table = str(tmp_path / "fact")
    jobs.merge_into_fact(spark, rows, table)
    jobs.merge_into_fact(spark, rows, table)
    merged = jobs.fact_table(spark, table)
    assert merged.count() == 10
    assert merged.select(*models.FACT_KEY).distinct().count() == 10


def test_layered_build_writes_every_layer(spark, tmp_path):
    # made-up polls that are unfit for staging, each for another reason
    unfit = [{"ingested_at": "yesterday", "feed_type": "etd", "payload": EDGE_SNAPSHOTS[0]["payload"]},
             {"ingested_at": "2024-03-05T00:00:00Z", "feed_type": "etd", "payload": {"root": None}}]
    folder = write_snapshot_files(str(tmp_path / "s"), EDGE_SNAPSHOTS + unfit)
    snaps = read_snapshots(spark, f"{folder}/*/*.json", multiline=True)
    built = jobs.layered_models_build(spark, snaps.drop("_corrupt_record"), str(tmp_path / "out"))
    assert built.fact.count() == 10
    assert spark.read.parquet(built.paths["dim_stations"]).count() == 2
    reasons = [row["reject_reason"] for row in spark.read.parquet(built.paths["quarantine"]).collect()]
    assert sorted(reasons) == ["bad_timestamp", "missing_payload", "other_feed"]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_batch_merges_keep_one_input_row_per_key_over_whole_tables(spark, table_set):
    folder = os.path.join(data_root(), table_set)
    merged = queries.merge_fact_delays(spark, folder).cache()
    rows = departures_to_trips(tables.etd_snapshots(spark, folder),
                               keep_position=True).select(*models.MERGE_COLUMNS)
    keys = merged.select(*models.FACT_KEY)
    # One row per key, over exactly the keys of all departure rows.
    assert merged.count() == keys.distinct().count()
    assert keys.subtract(rows.select(*models.FACT_KEY)).count() == 0
    assert rows.select(*models.FACT_KEY).subtract(keys).count() == 0
    # Every survivor is one whole input row, never a mix of copies.
    assert merged.subtract(rows).count() == 0
    merged.unpersist()
