WITH p AS (
  SELECT line_color, ingested_at, epoch_us(ingested_at) AS us,
         count(*) AS n, sum(delay_seconds) AS s, count(delay_seconds) AS c
  FROM trip_log
  WHERE line_color IS NOT NULL
  GROUP BY line_color, ingested_at
)
SELECT line_color, ingested_at,
       sum(n) OVER w::BIGINT AS rows_in_window,
       sum(s) OVER w / sum(c) OVER w AS rolling_avg_delay
FROM p
WINDOW w AS (PARTITION BY line_color ORDER BY us RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
