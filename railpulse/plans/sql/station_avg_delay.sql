SELECT station_name, avg(delay_seconds) AS avg_delay
FROM trip_log
WHERE station_name IS NOT NULL
GROUP BY station_name
