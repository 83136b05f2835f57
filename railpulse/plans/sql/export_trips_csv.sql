SELECT * FROM trip_log
