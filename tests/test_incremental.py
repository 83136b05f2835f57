"""Tables that grow or change by date, and the scheduled flow: made-up rows and whole small tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from railpulse.operators import metrics, risk, rollups
from railpulse.operators.departures import departures_to_trips
from railpulse.plans import jobs, queries, refresh
from railpulse.sources import tables
from railpulse.sources.dated import current_folders, read_dates, replace_dates
from tests.tripdata import trips

DAY = dt.datetime(2024, 3, 4, 10)


def same(left, right):
    right = right.select(*left.columns)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_only_replaced_dates_get_new_files(spark, tmp_path):
    root = str(tmp_path / "t")
    first = trips(spark, [{"ts": DAY + dt.timedelta(days=day), "delay": day} for day in (0, 0, 1, 2)])
    replace_dates(first, root)
    before = set(current_folders(spark, root))
    second = trips(spark, [{"ts": DAY + dt.timedelta(days=day), "delay": 9} for day in (1, 5)])
    replace_dates(second, root)
    after = set(current_folders(spark, root))
    assert len(before & after) == 2 and len(after) == 4
    table = read_dates(spark, root, first.schema)
    assert same(table, first.where("day(ingestion_date) <> 5").unionByName(second))
    os.remove(f"{root}/v=1/_SUCCESS")  # as if the second write had been stopped
    assert same(read_dates(spark, root, first.schema), first)


@pytest.mark.parametrize("folder", ["tables_small", "tables_odd"])
def test_reprocessed_dates_keep_their_rows_without_polls(spark, request, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    old, polls = tables.trip_log(spark, folder), tables.etd_snapshots(spark, folder)
    dates = ["2025-11-02", "2025-11-09", "2031-01-01"]
    table = str(tmp_path / "trips")
    replace_dates(old, table)
    polls = polls.where("ingested_at NOT LIKE '2025-11-09%'")
    once = jobs.reprocess_dates(spark, polls, table, dates)
    new = departures_to_trips(polls).where("ingestion_date = DATE'2025-11-02'")
    assert new.count() > 0 and same(once, old.where("ingestion_date <> DATE'2025-11-02'").unionByName(new))
    assert same(jobs.reprocess_dates(spark, polls, table, dates), once)


def test_datasets_from_stored_figures_equal_those_from_trips(spark, tables_small):
    table = tables.trip_log(spark, tables_small)
    for chosen in (table, table.where("day(ingestion_date) % 3 = 0"), table.limit(0)):
        figures = rollups.daily_figures(chosen)
        for name, build in rollups.DATASETS.items():
            assert build(figures).collect() == getattr(metrics, name)(chosen).collect(), name


def test_scheduled_runs_equal_one_run_over_everything(spark, tables_small, tmp_path, monkeypatch):
    responses, root = tables.poll_responses(spark, tables_small), str(tmp_path / "flow")
    figures = [row.asDict() for row in refresh.weekly_runs(spark, responses, root).orderBy("week_start").collect()]
    whole = queries.responses_to_trips_job(spark, tables_small)
    assert same(refresh.trips_table(spark, root), whole)
    assert figures[-1]["total_trips"] == whole.count() == sum(row["trips_added"] for row in figures)
    assert figures[1]["received"] > figures[1]["staged"] > 0
    rejected = spark.read.option("recursiveFileLookup", True).parquet(f"{root}/quarantine")
    assert rejected.where("reject_reason IS NULL").isEmpty()
    assert rejected.count() == rejected.select("response_id").distinct().count()
    assert rejected.count() + sum(row["staged"] for row in figures) == responses.count()

    def stopped(*args):
        raise RuntimeError("made up: the run is stopped before its trips are written")

    more = responses.withColumn("response_id", F.col("response_id") + 10_000_000)
    with monkeypatch.context() as broken:
        broken.setattr(refresh, "read_snapshots", stopped)
        with pytest.raises(RuntimeError):
            refresh.refresh(spark, more, root)
    assert refresh.trips_table(spark, root).count() == whole.count()
    refresh.refresh(spark, more, root)
    refresh.refresh(spark, more, root)
    assert refresh.trips_table(spark, root).count() == 2 * whole.count()


def test_risks_beat_the_constant_share_and_ignore_later_outcomes(spark, tables_mid):
    table = tables.trip_log(spark, tables_mid)
    earlier = table.where("ingested_at < TIMESTAMP'2025-11-10 00:00:00Z'")
    share = earlier.where("is_delayed = 'Yes'").count() / earlier.count()
    risks = risk.delay_risk_model(table).cache()

    def loss(chance):
        total = F.sum(-F.log(chance) * F.col("delayed") - F.log(1 - chance) * (F.col("observations") - F.col("delayed")))
        return risks.agg(total / F.sum("observations")).first()[0]

    assert loss(F.col("risk")) < loss(F.lit(share)) - 0.001
    flipped = table.withColumn("is_delayed", F.when(F.col("ingested_at") >= "2025-11-10", "No").otherwise(F.col("is_delayed")))
    assert same(risk.delay_risk_model(flipped).select(*risk.FEATURES, "risk"), risks.select(*risk.FEATURES, "risk"))


def test_risks_without_two_outcomes_and_for_new_values(spark):
    known = [{"line": line, "delay": delay} for line in ("RED", None) for delay in (0, 0, 500)]
    later = [{"line": line, "ts": DAY + dt.timedelta(days=9)} for line in ("RED", None, "PINK", "PINK")]
    cutoff = "2024-03-06T00:00:00Z"
    for table in (later, known[:2] + later, known[2:3] + later, known + later):
        rows = risk.delay_risk_model(trips(spark, table), cutoff).collect()
        assert sorted((row["line_color"] or "", row["observations"]) for row in rows) == [("", 1), ("PINK", 2), ("RED", 1)]
        assert all(0 < row["risk"] < 1 for row in rows)
    assert risk.delay_risk_model(trips(spark, known), cutoff).isEmpty()
