WITH r AS (
  SELECT line_color, delay_seconds,
         row_number() OVER (PARTITION BY line_color ORDER BY delay_seconds) AS k,
         count(*) OVER (PARTITION BY line_color) AS n
  FROM trip_log
  WHERE line_color IS NOT NULL AND delay_seconds IS NOT NULL
)
SELECT line_color, max(n)::BIGINT AS observations,
       min(delay_seconds) FILTER (WHERE k >= 0.5 * n) AS p50,
       min(delay_seconds) FILTER (WHERE k >= 0.9 * n) AS p90,
       min(delay_seconds) FILTER (WHERE k >= 0.99 * n) AS p99
FROM r
GROUP BY line_color
