SELECT line_color,
       count(*) FILTER (WHERE delay_category = 'On Time')::BIGINT AS on_time,
       count(*) FILTER (WHERE delay_category = 'Minor')::BIGINT AS minor,
       count(*) FILTER (WHERE delay_category = 'Moderate')::BIGINT AS moderate,
       count(*) FILTER (WHERE delay_category = 'Severe')::BIGINT AS severe
FROM trip_log
GROUP BY line_color
