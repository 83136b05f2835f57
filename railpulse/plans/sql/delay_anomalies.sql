WITH s AS (
  SELECT *,
         avg(delay_seconds) OVER (PARTITION BY line_color) AS mean,
         stddev_samp(delay_seconds) OVER (PARTITION BY line_color) AS sd
  FROM trip_log
)
SELECT ingested_at, station_name, station_abbr, destination, destination_abbr, minutes_to_departure,
       delay_seconds, platform, direction, line_color, train_cars, delay_minutes, is_delayed,
       delay_category, ingestion_date, ingestion_hour,
       CASE WHEN sd IS NULL OR sd = 0 OR delay_seconds IS NULL THEN NULL
            ELSE (delay_seconds - mean) / sd END AS z_score,
       coalesce(abs(CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (delay_seconds - mean) / sd END) > 3,
                false) AS is_anomaly
FROM s
