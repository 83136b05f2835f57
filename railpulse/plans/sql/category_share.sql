SELECT delay_category AS category,
       count(*)::BIGINT AS count,
       count(*)::DOUBLE * 100 / (SELECT count(*) FROM trip_log) AS share_pct
FROM trip_log
GROUP BY delay_category
