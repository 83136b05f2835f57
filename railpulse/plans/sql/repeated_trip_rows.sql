WITH r AS (SELECT ingestion_date, count(*) AS n FROM trip_log GROUP BY ingestion_date),
     d AS (SELECT ingestion_date, count(*) AS n FROM (SELECT DISTINCT * FROM trip_log) GROUP BY ingestion_date)
SELECT r.ingestion_date, r.n::BIGINT AS rows, d.n::BIGINT AS distinct_rows, (r.n - d.n)::BIGINT AS repeated
FROM r JOIN d ON r.ingestion_date IS NOT DISTINCT FROM d.ingestion_date
