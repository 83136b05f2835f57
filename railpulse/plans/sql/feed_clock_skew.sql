WITH r AS (
  SELECT CASE WHEN regexp_matches(ingested_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(ingested_at AS TIMESTAMPTZ) END AS fetched_at,
         payload.root.date AS d, payload.root.time AS t
  FROM etd_snapshots
), f AS (
  SELECT fetched_at,
         CASE WHEN regexp_matches(d, '^\d{2}/\d{2}/\d{4}$')
               AND regexp_matches(t, '^\d{2}:\d{2}:\d{2}\s+[AaPp][Mm]\s+(PDT|PST)$')
              THEN ((try_strptime(d || ' ' || substr(t, 1, 8), '%m/%d/%Y %H:%M:%S')
                        + CASE WHEN t LIKE '%PDT' THEN INTERVAL 7 HOUR ELSE INTERVAL 8 HOUR END) AT TIME ZONE 'UTC')
         END AS feed_at
  FROM r
)
SELECT fetched_at, feed_at, (epoch_us(fetched_at) - epoch_us(feed_at)) / 1000000.0 AS skew_seconds FROM f
