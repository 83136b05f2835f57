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
)
, k AS (SELECT * FROM l WHERE advisory_id IS NOT NULL AND ingested_at <= (SELECT max(TRY_CAST(ingested_at AS TIMESTAMPTZ)) FROM bsa_snapshots))
, v AS (SELECT *, row_number() OVER (PARTITION BY advisory_id ORDER BY ingested_at DESC NULLS LAST, description DESC NULLS LAST) AS rn FROM k)
, p AS (SELECT *, CASE WHEN regexp_matches(posted, '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2})\s+([AaPp][Mm])\s+(PDT|PST)\s*$') THEN ((try_strptime(regexp_extract(posted, '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2})\s+([AaPp][Mm])\s+(PDT|PST)\s*$', 1) || ' ' || regexp_extract(posted, '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2})\s+([AaPp][Mm])\s+(PDT|PST)\s*$', 2) || ' ' || regexp_extract(posted, '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2})\s+([AaPp][Mm])\s+(PDT|PST)\s*$', 3) || ' ' || regexp_extract(posted, '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2})\s+([AaPp][Mm])\s+(PDT|PST)\s*$', 4) || ':' || regexp_extract(posted, '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2})\s+([AaPp][Mm])\s+(PDT|PST)\s*$', 5) || ' ' || upper(regexp_extract(posted, '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2})\s+([AaPp][Mm])\s+(PDT|PST)\s*$', 6)), '%b %d %Y %I:%M %p') + CASE regexp_extract(posted, '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2})\s+([AaPp][Mm])\s+(PDT|PST)\s*$', 7) WHEN 'PDT' THEN INTERVAL 7 HOUR ELSE INTERVAL 8 HOUR END) AT TIME ZONE 'UTC') END AS posted_at, CASE WHEN regexp_matches(expires, '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2})\s+([AaPp][Mm])\s+(PDT|PST)\s*$') THEN ((try_strptime(regexp_extract(expires, '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2})\s+([AaPp][Mm])\s+(PDT|PST)\s*$', 1) || ' ' || regexp_extract(expires, '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2})\s+([AaPp][Mm])\s+(PDT|PST)\s*$', 2) || ' ' || regexp_extract(expires, '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2})\s+([AaPp][Mm])\s+(PDT|PST)\s*$', 3) || ' ' || regexp_extract(expires, '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2})\s+([AaPp][Mm])\s+(PDT|PST)\s*$', 4) || ':' || regexp_extract(expires, '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2})\s+([AaPp][Mm])\s+(PDT|PST)\s*$', 5) || ' ' || upper(regexp_extract(expires, '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2})\s+([AaPp][Mm])\s+(PDT|PST)\s*$', 6)), '%b %d %Y %I:%M %p') + CASE regexp_extract(expires, '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2})\s+([AaPp][Mm])\s+(PDT|PST)\s*$', 7) WHEN 'PDT' THEN INTERVAL 7 HOUR ELSE INTERVAL 8 HOUR END) AT TIME ZONE 'UTC') END AS expires_at FROM v WHERE rn = 1)
SELECT advisory_id, station, advisory_type, description, sms_text, posted_at, expires_at, ingested_at AS version_at
FROM p WHERE posted_at <= (SELECT max(TRY_CAST(ingested_at AS TIMESTAMPTZ)) FROM bsa_snapshots) AND (expires_at IS NULL OR (SELECT max(TRY_CAST(ingested_at AS TIMESTAMPTZ)) FROM bsa_snapshots) < expires_at)
