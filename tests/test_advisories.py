"""Advisory unnesting, local-time parsing, versions, episodes and merges.

Notices below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from railpulse.operators import advisories as adv
from railpulse.plans import jobs
from railpulse.schemas import BSA_SNAPSHOT


def _poll(at, notices, date="03/04/2024", time="16:00:00 PM PST"):
    items = [{"@id": i, "station": st, "type": "DELAY",
              "description": {"#cdata-section": desc}, "sms_text": {"#cdata-section": "sms"},
              "posted": posted, "expires": expires} for i, st, desc, posted, expires in notices]
    return (at, "bsa", {"root": {"date": date, "time": time, "bsa": items}})


@pytest.fixture()
def polls(spark):
    rows = [
        _poll("2024-03-05T00:00:01+00:00",
              [("101", "ALDR", "Track work at Alder. ", "Mon Mar 04 2024 01:15 PM PST",
                "Sun Nov 03 2024 01:30 AM PST")]),
        _poll("2024-03-05T00:05:01+00:00",
              [("101", "ALDR", "  Track work, revised.\n", "Mon Mar 04 2024 03:00 PM PST", None),
               ("102", "ALL", "Network notice", "Mon Mar 04 2024 01:00 PM PST", "Tue Mar 05 2024 01:00 PM PST")]),
        _poll("2024-03-05T01:00:01+00:00", [("101", "ALDR", "Track work, revised.", "Mon Mar 04 2024 03:00 PM PST", None)]),
        _poll("2024-03-05T01:00:01+00:00", []),
    ]
    return spark.createDataFrame(rows, BSA_SNAPSHOT)


def test_flatten_trims_texts(polls):
    rows = adv.flatten_advisories(polls).collect()
    assert len(rows) == 4
    assert {r.description for r in rows} == {"Track work at Alder.", "Track work, revised.", "Network notice"}


def test_local_times_across_zones(polls):
    first = [r for r in adv.advisory_times(adv.flatten_advisories(polls)).collect()
             if r.ingested_at == dt.datetime(2024, 3, 5, 0, 0, 1)][0]
    assert first.posted_at == dt.datetime(2024, 3, 4, 21, 15)
    assert first.expires_at == dt.datetime(2024, 11, 3, 9, 30)
    assert first.feed_at == dt.datetime(2024, 3, 5, 0, 0)


def test_autumn_repeated_hour_is_two_instants(spark):
    from pyspark.sql import functions as F
    from railpulse.functions.parsing import advisory_local_time
    df = spark.createDataFrame([("Sun Nov 03 2024 01:30 AM PDT",), ("Sun Nov 03 2024 01:30 AM PST",),
                                ("Sun Nov 03 2024 01:30 AM EST",), (None,)], "t string")
    got = [r[0] for r in df.select(advisory_local_time(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 11, 3, 8, 30), dt.datetime(2024, 11, 3, 9, 30), None, None]


def test_active_at_latest_poll(polls):
    rows = {r.advisory_id: r for r in adv.active_advisories(adv.flatten_advisories(polls)).collect()}
    # 102 is no longer listed, but its own times still put it in force.
    assert set(rows) == {"101", "102"}
    assert rows["101"].description == "Track work, revised."
    assert rows["101"].expires_at is None


def test_active_at_earlier_instant(polls):
    at = dt.datetime(2024, 3, 4, 21, 30)
    rows = {r.advisory_id: r for r in adv.active_advisories(adv.flatten_advisories(polls), at).collect()}
    assert rows == {}
    at = dt.datetime(2024, 3, 5, 0, 3)
    rows = {r.advisory_id: r for r in adv.active_advisories(adv.flatten_advisories(polls), at).collect()}
    assert set(rows) == {"101"} and rows["101"].description == "Track work at Alder."


def test_episodes_split_on_gaps(polls):
    eps = sorted((r.advisory_id, r.sightings, r.minutes)
                 for r in adv.advisory_episodes(adv.flatten_advisories(polls)).collect())
    assert eps == [("101", 1, 0.0), ("101", 2, 5.0), ("102", 1, 0.0)]


def test_history_merge_is_idempotent(spark, polls, tmp_path):
    listings = adv.flatten_advisories(polls)
    root = str(tmp_path / "advisories")
    first, second = polls.limit(1), polls
    jobs.merge_advisory_batch(spark, adv.flatten_advisories(first), root)
    jobs.merge_advisory_batch(spark, listings, root)
    once = sorted(map(tuple, jobs.advisory_table(spark, root).collect()), key=str)
    jobs.merge_advisory_batch(spark, listings, root)
    twice = sorted(map(tuple, jobs.advisory_table(spark, root).collect()), key=str)
    assert once == twice
    batch = sorted(map(tuple, adv.advisory_history(listings).collect()), key=str)
    assert once == batch
    assert second is polls
    versions = {r.advisory_id: r.versions for r in jobs.advisory_table(spark, root).collect()}
    assert versions == {"101": 2, "102": 1}


def test_default_instant_is_latest_poll_even_without_notices(spark):
    rows = [_poll("2024-03-05T00:00:01+00:00",
                  [("101", "ALDR", "Works", "Mon Mar 04 2024 01:15 PM PST", "Tue Mar 05 2024 04:00 PM PST")]),
            _poll("2024-03-06T00:00:01+00:00", [])]
    polls = spark.createDataFrame(rows, BSA_SNAPSHOT)
    listings = adv.flatten_advisories(polls)
    assert adv.active_advisories(listings, adv.latest_poll_time(polls)).count() == 0
    assert adv.active_advisories(listings).count() == 1
