"""Queries and their parameters from the command line."""

import pytest

from railpulse.__main__ import available, parameters
from railpulse.plans import queries


def test_parameters_take_the_type_of_their_default():
    assert parameters("station_trips", ["station=ALDR"]) == {"station": "ALDR"}
    assert parameters("top_delayed_trains", ["k=3"]) == {"k": 3}
    assert parameters("reprocess_dates_job", ["dates=2025-11-02,2025-11-03"]) == {"dates": ("2025-11-02", "2025-11-03")}
    with pytest.raises(ValueError, match="station"):
        parameters("station_trips", ["k=3"])
    assert {"station_trips", "delay_risk_model", "system_kpis"} <= set(available())


def test_one_station(spark, tables_small):
    trips = queries.station_trips(spark, tables_small)
    code = trips.where("station_abbr IS NOT NULL").groupBy("station_abbr").count().orderBy("count", "station_abbr").first()
    chosen = queries.station_trips(spark, tables_small, station=code["station_abbr"])
    assert chosen.count() == code["count"] < trips.count()


def test_preview_shows_rows_of_the_table(spark, tables_small):
    shown = queries.preview_trips(spark, tables_small, n=7)
    assert shown.count() == 7 and shown.exceptAll(queries.station_trips(spark, tables_small).select(*shown.columns)).isEmpty()
