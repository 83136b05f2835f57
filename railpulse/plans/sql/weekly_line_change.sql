WITH e AS (SELECT max(ingestion_date) AS d FROM trip_log),
t AS (
  SELECT line_color,
         avg(delay_seconds) FILTER (WHERE ingestion_date BETWEEN e.d - 6 AND e.d) AS recent_avg,
         avg(delay_seconds) FILTER (WHERE ingestion_date BETWEEN e.d - 13 AND e.d - 7) AS prior_avg,
         count(*) FILTER (WHERE ingestion_date BETWEEN e.d - 13 AND e.d) AS n
  FROM trip_log, e
  WHERE line_color IS NOT NULL
  GROUP BY line_color
)
SELECT line_color, recent_avg, prior_avg, recent_avg - prior_avg AS change
FROM t WHERE n > 0
