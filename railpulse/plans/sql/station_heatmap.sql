SELECT station_abbr, ingestion_hour, count(*)::BIGINT AS observations, avg(delay_seconds) AS avg_delay
FROM trip_log
WHERE station_abbr IS NOT NULL
GROUP BY station_abbr, ingestion_hour
