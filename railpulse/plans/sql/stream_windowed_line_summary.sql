WITH w AS (
  SELECT *, to_timestamp(floor(epoch_us(ingested_at) / 1800000000) * 1800) AS window_start
  FROM trip_log
)
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, line_color,
       count(*)::BIGINT AS total_trains,
       count(*) FILTER (WHERE is_delayed = 'Yes')::BIGINT AS delayed,
       round(avg(delay_seconds), 1) AS avg_delay_sec,
       max(delay_seconds) AS max_delay_sec
FROM w
WHERE window_start + INTERVAL 30 MINUTE <= (SELECT max(ingested_at) FROM trip_log) - INTERVAL 10 MINUTE
GROUP BY window_start, line_color
