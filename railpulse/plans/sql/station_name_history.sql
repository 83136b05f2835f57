WITH p AS (
  SELECT DISTINCT station_abbr, ingested_at, station_name
  FROM trip_log
  WHERE station_abbr IS NOT NULL AND station_name IS NOT NULL
), l AS (
  SELECT *, lag(station_name) OVER (PARTITION BY station_abbr ORDER BY ingested_at, station_name) AS prev
  FROM p
), s AS (
  SELECT station_abbr, station_name, ingested_at AS valid_from
  FROM l WHERE prev IS NULL OR prev <> station_name
)
SELECT station_abbr, station_name, valid_from,
       lead(valid_from) OVER (PARTITION BY station_abbr ORDER BY valid_from, station_name) AS valid_to,
       lead(valid_from) OVER (PARTITION BY station_abbr ORDER BY valid_from, station_name) IS NULL AS is_current
FROM s
