"""Reports with free-text columns or side outputs, checked on their fixed parts."""

from __future__ import annotations

from railpulse.operators.windows import delay_digest_texts
from railpulse.plans import jobs, queries
from railpulse.plans.reference_sql import facts_sql
from railpulse.sources import tables
from tests.compare import diff_rows, duckdb_rows
from tests.tripdata import trips

FACT_COLUMNS = ["window_start", "window_end", "worst_line", "worst_avg_delay", "worst_peak_delay",
                "peak_station", "worst_delayed", "worst_total", "best_line", "best_delayed"]


def test_digest_facts_match_reference(spark, tables_mid):
    digest = queries.delay_digest(spark, tables_mid)
    columns, expected = duckdb_rows(tables_mid, facts_sql("delay_digest"))
    assert columns == FACT_COLUMNS
    problems = diff_rows([tuple(r) for r in digest.select(*FACT_COLUMNS).collect()], expected)
    assert not problems, "\n".join(problems)
    texts = digest.select("worst_line", "commuter_update", "operations_alert", "tip").collect()
    assert all(r.worst_line in r.commuter_update and r.worst_line in r.operations_alert
               and r.worst_line in r.tip for r in texts)


def test_dashboard_refresh_writes_every_dataset(spark, tables_small, workdir):
    trips = tables.trip_log(spark, tables_small)
    refresh = jobs.dashboard_refresh(spark, trips, workdir)
    manifest = {r.dataset: r.rows for r in refresh.manifest.collect()}
    assert set(manifest) == set(jobs.DASHBOARD_DATASETS)
    for name, build in jobs.DASHBOARD_DATASETS.items():
        direct = build(trips)
        assert manifest[name] == direct.count()
        assert sorted(map(tuple, refresh.datasets[name].collect()), key=str) == \
            sorted(map(tuple, direct.collect()), key=str)


def test_digest_texts_leave_out_what_is_unknown(spark):
    rows = [{"ts": 1, "line": "RED", "delay": 125, "name": None}, {"ts": 2, "line": "RED", "delay": 124, "name": "Alder"},
            {"ts": 3, "line": "BLUE", "delay": 0}, {"ts": 31, "line": "BLUE", "delay": 7, "name": "Alder"}]
    both, alone = [tuple(row)[1:] for row in delay_digest_texts(trips(spark, rows)).orderBy("window_start").collect()]
    assert both == (
        "The RED line is experiencing the worst delays system-wide, averaging 125 seconds with a peak delay of 125 "
        "seconds. The BLUE line is performing well.",
        "PRIORITY: RED line requires immediate attention - 2 of 2 trains delayed.",
        "Add 10-15 minutes to RED line journeys or consider switching to the BLUE line which has only 0 delayed trains.")
    assert alone == (
        "The BLUE line is experiencing the worst delays system-wide, averaging 7 seconds with a peak delay of 7 seconds "
        "near Alder.", "PRIORITY: BLUE line requires immediate attention - 0 of 1 trains delayed.",
        "Add 10-15 minutes to BLUE line journeys.")
