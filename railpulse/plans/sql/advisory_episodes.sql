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
, s AS (SELECT DISTINCT advisory_id, ingested_at FROM l WHERE advisory_id IS NOT NULL AND ingested_at IS NOT NULL)
, g AS (SELECT *, CASE WHEN lag(ingested_at) OVER w IS NULL OR epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER w) > 900000000 THEN 1 ELSE 0 END AS new_ep FROM s WINDOW w AS (PARTITION BY advisory_id ORDER BY ingested_at))
, e AS (SELECT *, sum(new_ep) OVER (PARTITION BY advisory_id ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM g)
SELECT advisory_id, min(ingested_at) AS episode_start, max(ingested_at) AS episode_end, count(*)::BIGINT AS sightings,
       (epoch_us(max(ingested_at)) - epoch_us(min(ingested_at))) / 60000000.0 AS minutes
FROM e GROUP BY advisory_id, ep
