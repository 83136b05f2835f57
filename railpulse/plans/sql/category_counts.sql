SELECT delay_category AS category, count(*)::BIGINT AS count
FROM trip_log
GROUP BY delay_category
