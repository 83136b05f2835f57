SELECT row_number() OVER (ORDER BY delay_seconds DESC NULLS LAST, station_name ASC NULLS LAST,
                          destination ASC NULLS LAST, minutes_to_departure ASC NULLS LAST,
                          platform ASC NULLS LAST, direction ASC NULLS LAST, line_color ASC NULLS LAST,
                          train_cars ASC NULLS LAST, delay_minutes ASC NULLS LAST,
                          is_delayed ASC NULLS LAST, delay_category ASC NULLS LAST,
                          ingestion_hour ASC NULLS LAST)::BIGINT AS position,
       station_name, destination, minutes_to_departure, delay_seconds, platform, direction, line_color,
       train_cars, delay_minutes, is_delayed, delay_category, ingestion_hour
FROM trip_log
