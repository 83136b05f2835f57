WITH r AS (
  SELECT response_id, feed_type, http_status, body,
         CASE WHEN json_valid(body) THEN body END AS v,
         CASE WHEN regexp_matches(requested_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(CASE WHEN regexp_matches(requested_at, '(Z|[+-]\d{2}(:?\d{2})?)$') THEN requested_at ELSE requested_at || 'Z' END AS TIMESTAMPTZ) END AS ts
  FROM poll_responses
)
SELECT response_id,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS ingested_at,
       feed_type, body AS payload, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS ingestion_date,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d') || '/' || feed_type || '_' || strftime(ts AT TIME ZONE 'UTC', '%H%M%S') || '.json' AS path
FROM r
WHERE http_status = 200 AND feed_type IN ('etd', 'bsa') AND ts IS NOT NULL
  AND v IS NOT NULL AND json_type(v) = 'OBJECT' AND len(json_keys(v)) > 0
