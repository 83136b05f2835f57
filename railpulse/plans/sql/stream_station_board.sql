WITH s AS (
  SELECT TRY_CAST(ingested_at AS TIMESTAMPTZ) AS ingested_at, unnest(payload.root.station) AS st
  FROM etd_snapshots WHERE feed_type = 'etd'
), covered AS (
  SELECT * FROM s WHERE st.abbr IS NOT NULL AND ingested_at IS NOT NULL
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY st.abbr)
), e AS (
  SELECT ingested_at, st.abbr AS station_abbr, unnest(st.etd) AS etd FROM covered
), x AS (
  SELECT ingested_at, station_abbr, etd.destination AS destination, etd.abbreviation AS destination_abbr,
         unnest(etd.estimate) AS est, unnest(range(len(etd.estimate))) AS estimate_pos
  FROM e
)
SELECT DISTINCT station_abbr, ingested_at, destination, destination_abbr, est.color AS line_color, est.direction AS direction,
       est.platform AS platform,
       CASE WHEN est.minutes = 'Leaving' THEN 0
            ELSE TRY_CAST(regexp_extract(est.minutes, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) END AS minutes_to_departure,
       TRY_CAST(regexp_extract(est.delay, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) AS delay_seconds,
       CAST(estimate_pos AS INTEGER) AS estimate_pos
FROM x
