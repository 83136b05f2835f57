WITH r AS (
  SELECT to_timestamp(floor(epoch_us(ingested_at) / 1800000000) * 1800) AS window_start,
         line_color, delay_seconds, station_name, is_delayed
  FROM trip_log
  WHERE line_color IS NOT NULL AND delay_seconds IS NOT NULL
), l AS (
  SELECT window_start, line_color, avg(delay_seconds) AS mean, max(delay_seconds) AS peak,
         count(*) FILTER (WHERE is_delayed = 'Yes') AS delayed, count(*) AS total
  FROM r GROUP BY window_start, line_color
), p AS (
  SELECT l.window_start, l.line_color, min(r.station_name) AS peak_station
  FROM l JOIN r ON r.window_start = l.window_start AND r.line_color = l.line_color AND r.delay_seconds = l.peak
  GROUP BY l.window_start, l.line_color
), ranked AS (
  SELECT l.*, p.peak_station,
         row_number() OVER (PARTITION BY l.window_start ORDER BY mean DESC, l.line_color ASC) AS worst_rank,
         row_number() OVER (PARTITION BY l.window_start ORDER BY mean ASC, l.line_color ASC) AS best_rank
  FROM l JOIN p ON p.window_start = l.window_start AND p.line_color = l.line_color
)
SELECT w.window_start, w.window_start + INTERVAL 30 MINUTE AS window_end,
       w.line_color AS worst_line, round(w.mean, 1) AS worst_avg_delay, w.peak AS worst_peak_delay,
       w.peak_station, w.delayed::BIGINT AS worst_delayed, w.total::BIGINT AS worst_total,
       b.line_color AS best_line, b.delayed::BIGINT AS best_delayed
FROM ranked w JOIN ranked b ON b.window_start = w.window_start AND b.best_rank = 1
WHERE w.worst_rank = 1
