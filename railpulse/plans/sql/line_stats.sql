SELECT line_color,
       round_even(avg(delay_seconds) * 10, 0) / 10 AS avg_delay,
       count(*)::BIGINT AS total_trains,
       count(*) FILTER (WHERE is_delayed = 'Yes')::BIGINT AS delayed
FROM trip_log
WHERE line_color IS NOT NULL
GROUP BY line_color
