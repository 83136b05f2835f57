WITH a AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE is_delayed = 'Yes') AS d,
         avg(delay_seconds) AS av,
         max(delay_seconds) AS w
  FROM trip_log
)
SELECT n::BIGINT AS total_trains,
       d::BIGINT AS delayed_trains,
       CASE WHEN n = 0 THEN NULL ELSE round_even(d::DOUBLE * 100 / n * 10, 0) / 10 END AS delayed_pct,
       round_even(av * 10, 0) / 10 AS avg_delay,
       w AS worst_delay,
       (SELECT line_color FROM trip_log WHERE delay_seconds = a.w
        ORDER BY line_color ASC NULLS FIRST LIMIT 1) AS worst_delay_line
FROM a
