WITH placed AS (
  SELECT n.*, s.stop_no, epoch_us(ingested_at) + minutes_to_departure * 60000000::BIGINT AS departs,
         epoch_us(ingested_at) + (minutes_to_departure - minutes_from_start) * 60000000::BIGINT - delay_seconds * 1000000::BIGINT AS start
  FROM network_trips n JOIN line_stops s USING (line_color, direction, destination_abbr, station_abbr)
  WHERE minutes_to_departure IS NOT NULL AND delay_seconds IS NOT NULL
), breaks AS (
  SELECT *, CASE WHEN start - lag(start) OVER route <= 300000000 THEN 0 ELSE 1 END AS begins
  FROM placed WINDOW route AS (PARTITION BY line_color, direction, destination_abbr ORDER BY start)
), linked AS (
  SELECT *, sum(begins) OVER (PARTITION BY line_color, direction, destination_abbr ORDER BY start) AS run
  FROM breaks
)
SELECT line_color, direction, destination_abbr, to_timestamp(min(start) / 1000000.0) AS start_at, count(*) AS observations,
       count(DISTINCT station_abbr) AS stations, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       max(delay_seconds) AS max_delay
FROM linked GROUP BY line_color, direction, destination_abbr, run
