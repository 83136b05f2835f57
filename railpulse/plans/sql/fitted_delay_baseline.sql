WITH r AS (
  SELECT line_color, ingestion_hour, delay_seconds, ingested_at
  FROM trip_log
  WHERE line_color IS NOT NULL AND delay_seconds IS NOT NULL
), f AS (
  SELECT line_color, ingestion_hour, count(*) AS train_rows, avg(delay_seconds) AS train_mean,
         stddev_samp(delay_seconds) AS train_sd
  FROM r WHERE ingested_at < TIMESTAMPTZ '2025-11-10 00:00:00+00'
  GROUP BY line_color, ingestion_hour
)
SELECT f.line_color, f.ingestion_hour, f.train_rows::BIGINT AS train_rows, f.train_mean,
       CASE WHEN f.train_rows < 2 THEN NULL ELSE f.train_sd END AS train_sd,
       count(r.delay_seconds)::BIGINT AS scored,
       count(*) FILTER (WHERE f.train_sd IS NOT NULL AND f.train_sd <> 0 AND r.delay_seconds IS NOT NULL
                        AND abs(r.delay_seconds - f.train_mean) / f.train_sd > 3)::BIGINT AS flagged
FROM f
LEFT JOIN r ON r.line_color = f.line_color AND r.ingestion_hour = f.ingestion_hour
           AND r.ingested_at >= TIMESTAMPTZ '2025-11-10 00:00:00+00'
GROUP BY f.line_color, f.ingestion_hour, f.train_rows, f.train_mean, f.train_sd
