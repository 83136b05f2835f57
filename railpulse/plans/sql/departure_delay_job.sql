WITH s AS (
  SELECT ingested_at, unnest(payload.root.station) AS st FROM etd_snapshots
), e AS (
  SELECT ingested_at, st.name AS station_name, st.abbr AS station_abbr, unnest(st.etd) AS etd FROM s
), x AS (
  SELECT ingested_at, station_name, station_abbr, etd.destination AS destination,
         etd.abbreviation AS destination_abbr,
         unnest(etd.estimate) AS est, unnest(range(len(etd.estimate))) AS estimate_pos
  FROM e
), d AS (
  SELECT CASE WHEN regexp_matches(ingested_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
              THEN TRY_CAST(ingested_at AS TIMESTAMPTZ) END AS ingested_at,
         station_name, station_abbr, destination, destination_abbr,
         CASE WHEN est.minutes = 'Leaving' THEN 0
              ELSE TRY_CAST(regexp_extract(est.minutes, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) END
           AS minutes_to_departure,
         TRY_CAST(regexp_extract(est.delay, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) AS delay_seconds,
         est.platform AS platform, est.direction AS direction, est.color AS line_color,
         TRY_CAST(regexp_extract(est.length, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) AS train_cars,
         CAST(estimate_pos AS INTEGER) AS estimate_pos
  FROM x
), t AS (
  SELECT ingested_at, station_name, station_abbr, destination, destination_abbr, minutes_to_departure,
         delay_seconds, platform, direction, line_color, train_cars,
         round(delay_seconds::DOUBLE / 60, 2) AS delay_minutes,
         CASE WHEN delay_seconds > 120 THEN 'Yes' ELSE 'No' END AS is_delayed,
         CASE WHEN delay_seconds IS NULL THEN 'Severe' WHEN delay_seconds = 0 THEN 'On Time'
              WHEN delay_seconds <= 120 THEN 'Minor' WHEN delay_seconds <= 300 THEN 'Moderate'
              ELSE 'Severe' END AS delay_category,
         CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingestion_date,
         CAST(hour(ingested_at AT TIME ZONE 'UTC') AS INTEGER) AS ingestion_hour,
         estimate_pos
  FROM d
)
SELECT * EXCLUDE (estimate_pos) FROM t
