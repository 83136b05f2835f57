SELECT ingestion_hour,
       count(*)::BIGINT AS observations,
       count(*) FILTER (WHERE is_delayed = 'Yes')::BIGINT AS delayed,
       count(*) FILTER (WHERE is_delayed = 'Yes')::DOUBLE * 100 / count(*) AS delayed_pct,
       avg(delay_seconds) AS avg_delay
FROM trip_log
GROUP BY ingestion_hour
