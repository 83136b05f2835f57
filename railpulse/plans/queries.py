"""One entry function per query: ``(spark, tables_dir) -> DataFrame``.

Each function reads the stored tables it needs from ``tables_dir``
(``<name>.parquet``), runs the package's operators or jobs on them and
returns the result lazily where it can.  Jobs that write tables or keep
streaming state write under a fresh folder in the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.classify import ingestion_date
from railpulse.operators import advisories as adv
from railpulse.operators import forecast, metrics, models, quality, risk, runs, windows
from railpulse.operators.departures import departures_to_trips, flatten_departures as flatten
from railpulse.operators.departures import select_station
from railpulse.plans import jobs, refresh
from railpulse.schemas import POLL_RESPONSE, TRIPS
from railpulse.session import use_utc
from railpulse.sources import extract as extract_src
from railpulse.sources import responses as resp
from railpulse.sources import tables
from railpulse.sources.dated import replace_dates
from railpulse.sources.sinks import latest_version, read_trips, version_path, write_parquet
from railpulse.sources.sinks import write_clustered as write_clustered_table
from railpulse.sources.workspace import new_run_dir
from railpulse.streaming import jobs as streams


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.trip_log(spark, tables_dir)


def _network(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The densely polled trips and the stops of their routes."""
    use_utc(spark)
    return tables.network_trips(spark, tables_dir), tables.line_stops(spark, tables_dir)


def _etd(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.etd_snapshots(spark, tables_dir)


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return adv.flatten_advisories(tables.bsa_snapshots(spark, tables_dir))


# Dashboard and summary datasets over the trips table.

def line_delay_summary(spark, tables_dir):
    """Per line colour (NULL kept): observations, delayed, mean delay (half-up 1 dp) and worst delay."""
    return metrics.line_delay_summary(_trips(spark, tables_dir))


def system_kpis(spark, tables_dir):
    """The dashboard's headline row: counts, delayed share, mean and worst delay, worst line."""
    return metrics.system_kpis(_trips(spark, tables_dir))


def kpi_captions(spark, tables_dir):
    """Captions printed under the delayed-share and worst-delay figures."""
    return metrics.kpi_captions(_trips(spark, tables_dir))


def line_stats(spark, tables_dir):
    """Bar-chart data per known line: mean delay (ties to even), observations, delayed."""
    return metrics.line_stats(_trips(spark, tables_dir))


def category_counts(spark, tables_dir):
    """Observations per delay category, for the status distribution chart."""
    return metrics.category_counts(_trips(spark, tables_dir))


def category_share(spark, tables_dir):
    """Each delay category's percentage of all observations (the pie chart)."""
    return metrics.category_share(_trips(spark, tables_dir))


def station_avg_delay(spark, tables_dir):
    """Unrounded mean delay per origin station name."""
    return metrics.station_avg_delay(_trips(spark, tables_dir))


def top_delayed_stations(spark, tables_dir):
    """The ten station names with the highest mean delay, ranked on the unrounded mean."""
    return metrics.top_delayed_stations(_trips(spark, tables_dir), 10)


def line_direction_delay(spark, tables_dir):
    """Mean delay per line and direction, for the direction comparison chart."""
    return metrics.line_direction_delay(_trips(spark, tables_dir))


def line_ranking(spark, tables_dir):
    """Lines ranked on mean delay both ways: most delayed and best performing."""
    return metrics.line_ranking(_trips(spark, tables_dir))


def line_color_codes(spark, tables_dir):
    """Display colour of every line and delay category present."""
    return metrics.line_color_codes(_trips(spark, tables_dir))


def category_by_line(spark, tables_dir):
    """Delay-category mix per line in wide form, one count column per category."""
    return metrics.category_by_line(_trips(spark, tables_dir))


def station_heatmap(spark, tables_dir):
    """Observations and mean delay per station code and UTC hour of day."""
    return metrics.station_heatmap(_trips(spark, tables_dir))


def hourly_delay_profile(spark, tables_dir):
    """System-wide observations, delayed share and mean delay per UTC hour."""
    return metrics.hourly_delay_profile(_trips(spark, tables_dir))


def delay_histogram(spark, tables_dir):
    """Observations per line and one-minute delay bucket."""
    return metrics.delay_histogram(_trips(spark, tables_dir))


def daily_line_summary(spark, tables_dir):
    """The per-line summary per UTC date, for daily trend lines."""
    return metrics.daily_line_summary(_trips(spark, tables_dir))


def station_destination_summary(spark, tables_dir):
    """Delay summary per origin and destination code pair."""
    return metrics.station_destination_summary(_trips(spark, tables_dir))


def windowed_line_summary(spark, tables_dir):
    """The per-line summary per half-hour window, recomputed in batch so late rows count."""
    return metrics.windowed_line_summary(_trips(spark, tables_dir))


def station_reliability_rank(spark, tables_dir):
    """Station codes with at least 100 observations ranked by delayed share."""
    return metrics.station_reliability_rank(_trips(spark, tables_dir), 100)


def repeated_trip_rows(spark, tables_dir):
    """Per date: rows, distinct rows and repeats, to audit rows loaded twice."""
    return metrics.repeated_trip_rows(_trips(spark, tables_dir))


def weekly_line_change(spark, tables_dir):
    """Each line's mean delay over the latest seven dates against the seven before."""
    return metrics.weekly_line_change(_trips(spark, tables_dir))


def line_delay_percentiles(spark, tables_dir):
    """Approximate median, 90th and 99th percentile delay per line."""
    return metrics.line_delay_percentiles(_trips(spark, tables_dir))


def approx_distinct_stations_per_day(spark, tables_dir):
    """Approximate active stations and served connections per date."""
    return metrics.approx_distinct_stations_per_day(_trips(spark, tables_dir))


def station_trips(spark, tables_dir, station="all"):
    """The trips of one origin station code, or every trip for ``all``."""
    return select_station(_trips(spark, tables_dir), station)


def preview_trips(spark, tables_dir, n=20):
    """Any ``n`` trips in the columns of a short look at the table."""
    return metrics.preview_trips(_trips(spark, tables_dir), n)


# Ordered boards and top-k.

def top_delayed_trains(spark, tables_dir, k=5):
    """The ``k`` most delayed observations, as the load check lists them."""
    return metrics.top_delayed_trains(_trips(spark, tables_dir), k)


def delayed_board(spark, tables_dir):
    """Every delayed observation over all history, worst first, with its position."""
    return metrics.delayed_board(_trips(spark, tables_dir))


def current_delayed_board(spark, tables_dir):
    """The delayed board restricted to the latest poll instant."""
    return metrics.current_delayed_board(_trips(spark, tables_dir))


def trips_by_delay(spark, tables_dir):
    """The serving view: every row's display columns, worst delay first, with position."""
    return metrics.trips_by_delay(_trips(spark, tables_dir))


def top_delays_per_line(spark, tables_dir):
    """Each line's three worst delayed observations with where and when."""
    return metrics.top_delays_per_line(_trips(spark, tables_dir), 3)


# Analytics over time.

def delay_anomalies(spark, tables_dir):
    """Every row with its z-score within its line and an anomaly flag above three deviations."""
    return windows.delay_anomalies(_trips(spark, tables_dir))


def rolling_line_delay(spark, tables_dir):
    """Rolling one-hour mean delay per line at every poll instant."""
    return windows.rolling_line_delay(_trips(spark, tables_dir))


def delay_incidents(spark, tables_dir):
    """Runs of consecutive polls in which a line at a station kept showing delays."""
    return windows.delay_incidents(_trips(spark, tables_dir))


def station_name_history(spark, tables_dir):
    """Periods during which each station code carried each name."""
    return windows.station_name_history(_trips(spark, tables_dir))


def delay_digest(spark, tables_dir):
    """The half-hourly report: worst and best line per window with update, alert and tip texts."""
    return windows.delay_digest(_trips(spark, tables_dir))


def fitted_delay_baseline(spark, tables_dir):
    """Per line and hour, a delay baseline fitted before the cut-off and the later rows it flags."""
    return forecast.fitted_delay_baseline(_trips(spark, tables_dir))


def delay_forecast(spark, tables_dir):
    """One-step-ahead forecast of each line's mean delay for the next half-hour window."""
    return forecast.delay_forecast(_trips(spark, tables_dir))


def delay_risk_model(spark, tables_dir, cutoff=forecast.DEFAULT_CUTOFF):
    """Per line, station, direction and hour after the cut-off, the risk of a delay learned from the weeks before."""
    return risk.delay_risk_model(_trips(spark, tables_dir), cutoff)


def delay_digest_texts(spark, tables_dir):
    """The half-hourly report's update, alert and tip in fixed wording."""
    return windows.delay_digest_texts(_trips(spark, tables_dir))


def train_run_linking(spark, tables_dir):
    """Links observations into train runs across stations and polls, writes them, and returns one row per run."""
    return jobs.link_train_runs(spark, *_network(spark, tables_dir), new_run_dir(spark, "train_run_linking"))


def trains_per_line(spark, tables_dir):
    """Per line, linked train runs against raw observations."""
    return runs.trains_per_line(runs.train_runs(runs.linked_observations(*_network(spark, tables_dir))))


def service_gaps(spark, tables_dir):
    """Per route and station, the time between consecutive trains."""
    return runs.service_gaps(*_network(spark, tables_dir))


def segment_delays(spark, tables_dir):
    """Per pair of consecutive stops, the delay that trains gain between them."""
    return runs.segment_delays(*_network(spark, tables_dir))


def missed_connections(spark, tables_dir):
    """Per station and pair of lines, how often late trains make riders miss their change, and how long they wait."""
    return runs.connections(*_network(spark, tables_dir))


def departure_estimate_accuracy(spark, tables_dir):
    """Per line and minutes ahead, how far announced departures were off."""
    return runs.departure_estimate_accuracy(*_network(spark, tables_dir))


def forecast_accuracy(spark, tables_dir):
    """Held-out error of the delay forecast against a naive forecast that repeats the latest window mean."""
    return forecast.forecast_accuracy(forecast.delay_forecast(_trips(spark, tables_dir)))


def station_heatmap_wide(spark, tables_dir):
    """The station-by-hour heatmap with one mean-delay column per hour."""
    return metrics.station_heatmap_wide(_trips(spark, tables_dir))


# Departure snapshots: staging, models and audits.

def flatten_departures(spark, tables_dir):
    """Staging rows: one typed row per departure estimate, with its position."""
    return flatten(_etd(spark, tables_dir), keep_position=True)


def dim_stations(spark, tables_dir):
    """Station dimension: latest name, first and last sighting per station code."""
    return models.dim_stations(models.stations_with_estimates(_etd(spark, tables_dir)))


def fact_delays(spark, tables_dir):
    """Delay fact keyed by poll, station, destination and position, with the current station name."""
    snapshots = _etd(spark, tables_dir)
    delays = departures_to_trips(snapshots, keep_position=True)
    stations = models.dim_stations(models.stations_with_estimates(snapshots))
    return models.fact_delays(delays, stations)


def duplicate_snapshots(spark, tables_dir):
    """Departure polls staged more than once, with their copy counts."""
    return quality.duplicate_snapshots(_etd(spark, tables_dir))


def polling_gaps(spark, tables_dir):
    """Stretches over ten minutes in which a station went unpolled."""
    return quality.polling_gaps(_etd(spark, tables_dir))


def feed_clock_skew(spark, tables_dir):
    """How far each poll's feed clock lags its fetch time, in seconds."""
    return quality.feed_clock_skew(_etd(spark, tables_dir))


def estimate_parse_failures(spark, tables_dir):
    """Missing and unparseable minutes, delay and length over all raw estimates."""
    return quality.estimate_parse_failures(_etd(spark, tables_dir))


def staged_snapshot_counts(spark, tables_dir):
    """Staged snapshots per UTC date and feed."""
    use_utc(spark)
    return quality.staged_snapshot_counts(tables.etd_snapshots(spark, tables_dir),
                                          tables.bsa_snapshots(spark, tables_dir))


# Advisories.

def flatten_advisories(spark, tables_dir):
    """One row per listed service notice, texts unwrapped and trimmed."""
    return _listings(spark, tables_dir).select(
        "ingested_at", "advisory_id", "station", "advisory_type", "description", "sms_text",
        "posted", "expires", "feed_date", "feed_time")


def advisory_times(spark, tables_dir):
    """Notice and feed local times as UTC instants."""
    return adv.advisory_times(_listings(spark, tables_dir))


def active_advisories(spark, tables_dir):
    """Notices in force at the latest poll, each in its latest version."""
    polls = tables.bsa_snapshots(spark, tables_dir)
    return adv.active_advisories(_listings(spark, tables_dir), adv.latest_poll_time(polls))


def advisory_episodes(spark, tables_dir):
    """Episodes of continuous presence of each notice in the feed."""
    return adv.advisory_episodes(_listings(spark, tables_dir))


def advisory_station_delays(spark, tables_dir):
    """Delays observed at a notice's station while the notice was in force."""
    return adv.advisory_station_delays(_listings(spark, tables_dir), _trips(spark, tables_dir))


# Raw responses and the CSV extract.

def validate_snapshots(spark, tables_dir):
    """Writes valid responses and, with its reason, every rejected one to its table; returns all with their reason."""
    use_utc(spark)
    checked = jobs.validate_snapshots_job(spark, tables.poll_responses(spark, tables_dir), new_run_dir(spark, "validate_snapshots"))
    valid = checked.valid.select("response_id", F.lit(None).cast("string").alias("reject_reason"))
    return valid.unionByName(checked.quarantine.select("response_id", "reject_reason"))


def infer_feed_schema(spark, tables_dir):
    """Field paths and types across all response bodies, with body counts per type."""
    use_utc(spark)
    return resp.field_type_report(spark, tables.poll_responses(spark, tables_dir))


def extract_rejects(spark, tables_dir):
    """Extract lines the trips load refuses, with the reason."""
    use_utc(spark)
    return extract_src.extract_rejects(tables.extract_lines(spark, tables_dir))


# Jobs that write tables.

def departure_delay_job(spark, tables_dir):
    """The batch delay job: writes trips by date, a line summary and a CSV extract; returns the trips."""
    return jobs.departure_delay_job(spark, _etd(spark, tables_dir),
                                    new_run_dir(spark, "departure_delay_job")).trips


def warehouse_load_job(spark, tables_dir):
    """Loads the CSV extract into the trips table with quarantine; returns the table."""
    use_utc(spark)
    run = new_run_dir(spark, "warehouse_load_job")
    result = jobs.warehouse_load_job(spark, tables.extract_lines(spark, tables_dir),
                                     os.path.join(run, "trips"), run)
    return result.table


def ingest_responses_job(spark, tables_dir):
    """Stages usable raw responses as envelopes by date and feed; returns the envelopes."""
    use_utc(spark)
    run = new_run_dir(spark, "ingest_responses_job")
    return jobs.ingest_responses_job(spark, tables.poll_responses(spark, tables_dir),
                                     os.path.join(run, "staging"))


def responses_to_trips_job(spark, tables_dir):
    """Stages raw departure responses as files, then turns the staged files into the trips table."""
    use_utc(spark)
    return jobs.responses_to_trips_job(spark, tables.poll_responses(spark, tables_dir),
                                       new_run_dir(spark, "responses_to_trips_job")).trips


def layered_models_build(spark, tables_dir):
    """Writes staging, intermediate, station and fact tables; returns the fact."""
    return jobs.layered_models_build(spark, _etd(spark, tables_dir),
                                     new_run_dir(spark, "layered_models_build")).fact


def dashboard_refresh(spark, tables_dir):
    """Recomputes and writes every dashboard dataset; returns the manifest."""
    return jobs.dashboard_refresh(spark, _trips(spark, tables_dir),
                                  new_run_dir(spark, "dashboard_refresh")).manifest


def export_trips_csv(spark, tables_dir):
    """Exports trips as gzip CSV with a header; returns the extract read back."""
    return jobs.export_trips_csv(spark, _trips(spark, tables_dir), new_run_dir(spark, "export_trips_csv"))


def write_clustered(spark, tables_dir):
    """Rewrites trips partitioned by date and sorted for skipping; returns the table read back."""
    trips = _trips(spark, tables_dir)
    path = os.path.join(new_run_dir(spark, "write_clustered"), "trips")
    write_clustered_table(trips, path)
    return read_trips(spark, path)


def reprocess_dates_job(spark, tables_dir, dates=("2025-11-02", "2025-11-09")):
    """Rebuilds the given UTC dates of a trips table by date from the staged polls; returns the whole table."""
    trips, table = _trips(spark, tables_dir), os.path.join(new_run_dir(spark, "reprocess_dates_job"), "trips")
    replace_dates(trips, table)
    return jobs.reprocess_dates(spark, _etd(spark, tables_dir), table, dates)


def dashboard_rollup_job(spark, tables_dir):
    """Stores dashboard figures per date, adds the latest date from its trips alone, and writes the datasets; returns the figures."""
    trips, run = _trips(spark, tables_dir), new_run_dir(spark, "dashboard_rollup_job")
    table, latest = os.path.join(run, "figures"), trips.agg(F.max("ingestion_date")).first()[0]
    day = F.col("ingestion_date")
    jobs.add_daily_figures(spark, trips.where(day < F.lit(latest)), table)
    figures = jobs.add_daily_figures(spark, trips.where(day == F.lit(latest)), table)
    jobs.write_rollup_datasets(figures, run)
    return figures


def scheduled_refresh_job(spark, tables_dir):
    """Runs the scheduled flow once per week of responses, each run receiving the week before again; returns its figures."""
    use_utc(spark)
    return refresh.weekly_runs(spark, tables.poll_responses(spark, tables_dir), new_run_dir(spark, "scheduled_refresh_job"))


def _poll_day() -> Column:
    """UTC date of a poll, from its ``ingested_at`` text."""
    return F.to_date(F.substring("ingested_at", 1, 10))


def _ingestion_batches(rows: DataFrame, day: Column, batches: int = 4) -> list:
    """Split rows into ``batches`` contiguous ranges of ``day`` (date NULL goes last)."""
    bounds = rows.agg(F.min(day), F.max(day)).first()
    if bounds[0] is None:
        return [rows]
    lo, hi = bounds
    span = (hi - lo).days + 1
    step = max(1, -(-span // batches))
    out = []
    for i in range(0, span, step):
        first, after = F.date_add(F.lit(lo), i), F.date_add(F.lit(lo), i + step)
        out.append(rows.filter((day >= first) & (day < after)))
    out.append(rows.filter(day.isNull()))
    return out


def merge_fact_delays(spark, tables_dir):
    """Upserts departure rows batch by batch (one batch replayed) into the fact by key.

    The polls are flattened once into a landing table partitioned by UTC
    date; each batch then reads only its own dates from it (partition
    pruning), the way daily deliveries arrive, instead of rescanning and
    reparsing the raw polls for every batch.
    """
    run = new_run_dir(spark, "merge_fact_delays")
    table = os.path.join(run, "fact")
    landing = os.path.join(run, "landing")
    rows = departures_to_trips(_etd(spark, tables_dir), keep_position=True) \
        .select(*models.MERGE_COLUMNS).withColumn("ingestion_date", ingestion_date(F.col("ingested_at")))
    write_parquet(rows, landing, ["ingestion_date"])
    landed = spark.read.schema(rows.schema).parquet(landing)
    batches = _ingestion_batches(landed, F.col("ingestion_date"))
    for batch in batches + batches[:1]:
        jobs.merge_into_fact(spark, batch, table)
    return jobs.fact_table(spark, table).select(*models.MERGE_COLUMNS)


def advisory_history_merge(spark, tables_dir):
    """Merges advisory polls batch by batch (one batch replayed) into the notice table."""
    use_utc(spark)
    snapshots = tables.bsa_snapshots(spark, tables_dir)
    root = os.path.join(new_run_dir(spark, "advisory_history_merge"), "advisories")
    batches = _ingestion_batches(snapshots, _poll_day())
    for batch in batches + batches[:1]:
        jobs.merge_advisory_batch(spark, adv.flatten_advisories(batch), root)
    return jobs.advisory_table(spark, root)


# Streams, run until caught up over the stored tables.

def _run(query) -> None:
    """Wait until the stream has caught up, however long that takes; its failure is raised here."""
    query.awaitTermination()


def stream_trips(spark, tables_dir):
    """Streams staged departure polls into a trips table until caught up; returns the table."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_trips")
    source = streams.snapshot_stream(spark, tables.table_path(tables_dir, tables.ETD_SNAPSHOTS), "etd")
    sink = os.path.join(run, "trips")
    _run(streams.stream_trips(spark, source, sink, os.path.join(run, "checkpoint"),
                              streams.AVAILABLE_NOW))
    return read_trips(spark, sink)


def _trip_stream(spark, tables_dir):
    return streams.read_stream(spark, tables.table_path(tables_dir, tables.TRIP_LOG), TRIPS)


def stream_line_summary(spark, tables_dir):
    """Streams trip rows into the all-history line summary; returns its latest version."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_line_summary")
    root = os.path.join(run, "summary")
    _run(streams.stream_line_summary(spark, _trip_stream(spark, tables_dir), root,
                                     os.path.join(run, "checkpoint"), streams.AVAILABLE_NOW))
    return spark.read.parquet(version_path(root, latest_version(spark, root)))


def stream_windowed_line_summary(spark, tables_dir):
    """Streams half-hour line summaries, each emitted once after a ten-minute allowance."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_windowed_line_summary")
    sink = os.path.join(run, "windows")
    _run(streams.stream_windowed_line_summary(spark, _trip_stream(spark, tables_dir), sink,
                                              os.path.join(run, "checkpoint"), streams.AVAILABLE_NOW))
    return spark.read.parquet(sink)


def stream_validate_snapshots(spark, tables_dir):
    """Streams responses to the valid sink or quarantine; returns each with its reason."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_validate_snapshots")
    valid, quarantine = os.path.join(run, "valid"), os.path.join(run, "quarantine")
    source = streams.read_stream(spark, tables.table_path(tables_dir, tables.POLL_RESPONSES), POLL_RESPONSE)
    _run(streams.stream_validate_responses(spark, source, valid, quarantine,
                                           os.path.join(run, "checkpoint"), streams.AVAILABLE_NOW))
    ok = spark.read.parquet(valid).select("response_id", F.lit(None).cast("string").alias("reject_reason"))
    bad = spark.read.parquet(quarantine).select("response_id", "reject_reason")
    return ok.unionByName(bad)


def stream_station_board(spark, tables_dir):
    """Streams departure polls into the live board of every station's latest poll; returns the board."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_station_board")
    root = os.path.join(run, "board")
    source = streams.snapshot_stream(spark, tables.table_path(tables_dir, tables.ETD_SNAPSHOTS), "etd")
    _run(streams.stream_station_board(spark, source, root, os.path.join(run, "checkpoint"), streams.AVAILABLE_NOW))
    return streams.station_board(spark, root)


def stream_advisory_latest(spark, tables_dir):
    """Streams advisory polls into the latest version of each notice; returns the table."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_advisory_latest")
    root = os.path.join(run, "notices")
    source = streams.snapshot_stream(spark, tables.table_path(tables_dir, tables.BSA_SNAPSHOTS), "bsa")
    _run(streams.stream_advisory_latest(spark, source, root, os.path.join(run, "checkpoint"),
                                        streams.AVAILABLE_NOW))
    return spark.read.parquet(version_path(root, latest_version(spark, root)))


def stream_advisory_delays(spark, tables_dir):
    """Streams advisory polls and trips side by side; returns the delays seen while each station notice was in force."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_advisory_delays")
    notices, counts = os.path.join(run, "notices"), os.path.join(run, "counts")
    polls = streams.snapshot_stream(spark, tables.table_path(tables_dir, tables.BSA_SNAPSHOTS), "bsa")
    running = [streams.stream_advisory_latest(spark, polls, notices, os.path.join(run, "notices-checkpoint"), streams.AVAILABLE_NOW),
               streams.stream_poll_delays(spark, _trip_stream(spark, tables_dir), counts,
                                          os.path.join(run, "counts-checkpoint"), streams.AVAILABLE_NOW)]
    for query in running:
        _run(query)
    return streams.live_advisory_delays(spark, notices, counts)
