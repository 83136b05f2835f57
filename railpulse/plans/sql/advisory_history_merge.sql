WITH b AS (
  SELECT ingested_at AS raw_at, payload.root.date AS feed_date, payload.root.time AS feed_time,
         unnest(payload.root.bsa) AS n
  FROM bsa_snapshots
), l AS (
  SELECT CASE WHEN regexp_matches(raw_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(raw_at AS TIMESTAMPTZ) END AS ingested_at,
         n."@id" AS advisory_id, n.station AS station, n."type" AS advisory_type,
         regexp_replace(n.description."#cdata-section", '^\s+|\s+$', '', 'g') AS description,
         regexp_replace(n.sms_text."#cdata-section", '^\s+|\s+$', '', 'g') AS sms_text,
         n.posted AS posted, n.expires AS expires, feed_date, feed_time
  FROM b
), v AS (SELECT *, row_number() OVER (PARTITION BY advisory_id ORDER BY ingested_at DESC NULLS LAST, description DESC NULLS LAST) AS rn FROM l WHERE advisory_id IS NOT NULL)
SELECT v.advisory_id, station, advisory_type, description, sms_text, posted, expires, s.first_seen, s.last_seen, s.versions
FROM v JOIN (SELECT advisory_id, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
                   count(DISTINCT {'d': description, 's': sms_text, 'p': posted})::BIGINT AS versions
            FROM l WHERE advisory_id IS NOT NULL GROUP BY advisory_id) s ON s.advisory_id = v.advisory_id
WHERE rn = 1
