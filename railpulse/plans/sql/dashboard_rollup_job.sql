SELECT ingestion_date, station_name, line_color, direction, delay_category, count(*) AS trains,
       count(*) FILTER (WHERE is_delayed = 'Yes') AS delayed, count(delay_seconds) AS known_delays,
       CAST(coalesce(sum(delay_seconds), 0) AS BIGINT) AS delay_sum, max(delay_seconds) AS max_delay
FROM trip_log GROUP BY ALL
