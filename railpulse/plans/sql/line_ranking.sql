WITH m AS (
  SELECT line_color, avg(delay_seconds) AS avg_delay
  FROM trip_log
  WHERE line_color IS NOT NULL
  GROUP BY line_color
  HAVING avg(delay_seconds) IS NOT NULL
)
SELECT line_color, avg_delay,
       row_number() OVER (ORDER BY avg_delay DESC, line_color ASC)::INTEGER AS rank_most_delayed,
       row_number() OVER (ORDER BY avg_delay ASC, line_color ASC)::INTEGER AS rank_best
FROM m
