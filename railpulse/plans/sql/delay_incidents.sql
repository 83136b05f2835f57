WITH p AS (
  SELECT station_abbr, line_color, ingested_at,
         bool_or(is_delayed = 'Yes') AS delayed, max(delay_seconds) AS mx
  FROM trip_log
  WHERE station_abbr IS NOT NULL AND line_color IS NOT NULL
  GROUP BY station_abbr, line_color, ingested_at
), g AS (
  SELECT *, sum(CASE WHEN delayed THEN 0 ELSE 1 END)
              OVER (PARTITION BY station_abbr, line_color ORDER BY ingested_at
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM p
)
SELECT station_abbr, line_color, min(ingested_at) AS start_at, max(ingested_at) AS end_at,
       count(*)::BIGINT AS polls, max(mx) AS max_delay
FROM g
WHERE delayed
GROUP BY station_abbr, line_color, grp
