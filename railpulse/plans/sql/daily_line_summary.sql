SELECT ingestion_date, line_color,
       count(*)::BIGINT AS total_trains,
       count(*) FILTER (WHERE is_delayed = 'Yes')::BIGINT AS delayed,
       round(avg(delay_seconds), 1) AS avg_delay_sec,
       max(delay_seconds) AS max_delay_sec
FROM trip_log
GROUP BY ingestion_date, line_color
