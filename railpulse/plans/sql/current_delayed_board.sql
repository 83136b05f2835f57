SELECT row_number() OVER (ORDER BY delay_seconds DESC NULLS LAST, station_name ASC NULLS LAST,
                          destination ASC NULLS LAST, line_color ASC NULLS LAST,
                          minutes_to_departure ASC NULLS LAST, delay_category ASC NULLS LAST,
                          direction ASC NULLS LAST)::BIGINT AS position,
       station_name, destination, line_color, minutes_to_departure, delay_seconds, delay_category, direction
FROM trip_log
WHERE is_delayed = 'Yes' AND ingested_at = (SELECT max(ingested_at) FROM trip_log)
