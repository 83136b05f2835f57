SELECT ingestion_date,
       count(DISTINCT station_abbr)::BIGINT AS stations,
       count(DISTINCT CASE WHEN station_abbr IS NOT NULL AND destination_abbr IS NOT NULL
                           THEN [station_abbr, destination_abbr] END)::BIGINT AS connections
FROM trip_log
GROUP BY ingestion_date
