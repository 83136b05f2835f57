SELECT line_color, direction, round_even(avg(delay_seconds) * 10, 0) / 10 AS avg_delay
FROM trip_log
WHERE line_color IS NOT NULL AND direction IS NOT NULL
GROUP BY line_color, direction
