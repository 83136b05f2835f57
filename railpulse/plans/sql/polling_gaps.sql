WITH p AS (
  SELECT DISTINCT station_abbr, ts FROM (
    SELECT CASE WHEN regexp_matches(ingested_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(ingested_at AS TIMESTAMPTZ) END AS ts,
           unnest(list_transform(payload.root.station, lambda s: s.abbr)) AS station_abbr
    FROM etd_snapshots)
  WHERE station_abbr IS NOT NULL AND ts IS NOT NULL
), g AS (
  SELECT station_abbr, ts AS gap_start, lead(ts) OVER (PARTITION BY station_abbr ORDER BY ts) AS gap_end FROM p
)
SELECT station_abbr, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM g
WHERE gap_end IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 > 10
