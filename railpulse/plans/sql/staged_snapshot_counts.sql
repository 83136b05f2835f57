SELECT CAST(CASE WHEN regexp_matches(ingested_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(ingested_at AS TIMESTAMPTZ) END AT TIME ZONE 'UTC' AS DATE)
         AS ingestion_date,
       feed_type, count(*)::BIGINT AS snapshots
FROM (SELECT ingested_at, feed_type FROM etd_snapshots UNION ALL SELECT ingested_at, feed_type FROM bsa_snapshots)
GROUP BY ALL
