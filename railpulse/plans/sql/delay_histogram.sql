SELECT line_color, CAST(floor(delay_seconds / 60.0) AS INTEGER) AS bucket, count(*)::BIGINT AS observations
FROM trip_log
GROUP BY line_color, CAST(floor(delay_seconds / 60.0) AS INTEGER)
