WITH r AS (
  SELECT response_id, requested_at, feed_type, http_status, body,
         CASE WHEN json_valid(body) THEN body END AS v,
         CASE WHEN regexp_matches(requested_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(CASE WHEN regexp_matches(requested_at, '(Z|[+-]\d{2}(:?\d{2})?)$') THEN requested_at ELSE requested_at || 'Z' END AS TIMESTAMPTZ) END AS ts
  FROM poll_responses
), c AS (
  SELECT *,
    CASE
      WHEN body IS NOT NULL AND (v IS NULL OR json_type(v) <> 'OBJECT'
           OR coalesce(json_type(v, '$.root.station') = 'OBJECT', false)
           OR coalesce(list_contains(json_type(v, '$.root.station[*].etd'), 'OBJECT'), false)
           OR coalesce(list_contains(json_type(v, '$.root.station[*].etd[*].estimate'), 'OBJECT'), false))
        THEN 'malformed'
      WHEN ts IS NULL THEN 'bad_timestamp'
      WHEN feed_type IS NULL OR feed_type NOT IN ('etd', 'bsa') THEN 'unknown_feed'
      WHEN body IS NULL OR json_extract(v, '$.root') IS NULL THEN 'missing_payload'
    END AS reject_reason
  FROM r
)
SELECT response_id, reject_reason FROM c
