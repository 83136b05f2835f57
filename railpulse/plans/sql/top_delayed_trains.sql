SELECT row_number() OVER (ORDER BY delay_seconds DESC NULLS LAST, station_name ASC NULLS LAST,
                          destination ASC NULLS LAST, line_color ASC NULLS LAST,
                          delay_category ASC NULLS LAST)::INTEGER AS position,
       station_name, destination, line_color, delay_seconds, delay_category
FROM trip_log
WHERE is_delayed = 'Yes'
ORDER BY position
LIMIT 5
