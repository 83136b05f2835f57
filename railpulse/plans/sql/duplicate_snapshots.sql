SELECT ingested_at, payload.root.station[1].abbr AS station_abbr, count(*)::BIGINT AS copies
FROM etd_snapshots
GROUP BY ingested_at, feed_type, payload
HAVING count(*) > 1
