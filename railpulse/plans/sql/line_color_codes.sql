SELECT 'line' AS kind, line_color AS value,
       CASE line_color WHEN 'GREEN' THEN '#339933' WHEN 'RED' THEN '#ff0000'
                       WHEN 'YELLOW' THEN '#ffff33' WHEN 'BLUE' THEN '#0099cc'
                       WHEN 'ORANGE' THEN '#ff9933' END AS hex
FROM (SELECT DISTINCT line_color FROM trip_log WHERE line_color IS NOT NULL)
UNION ALL
SELECT 'category' AS kind, delay_category AS value,
       CASE delay_category WHEN 'On Time' THEN '#339933' WHEN 'Minor' THEN '#ffff33'
                           WHEN 'Moderate' THEN '#ff9933' WHEN 'Severe' THEN '#ff0000' END AS hex
FROM (SELECT DISTINCT delay_category FROM trip_log WHERE delay_category IS NOT NULL)
