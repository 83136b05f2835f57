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
), last_seen AS (
  SELECT * FROM linked QUALIFY row_number() OVER (PARTITION BY line_color, direction, destination_abbr, run, station_abbr
    ORDER BY ingested_at DESC, minutes_to_departure, delay_seconds DESC) = 1
), departures AS (
  SELECT * FROM last_seen WHERE minutes_to_departure <= 5
)
SELECT l.line_color, l.minutes_to_departure AS minutes_ahead, count(*) AS estimates,
       avg(abs(l.departs - d.departs) / 60000000.0) AS avg_error, count(*) FILTER (WHERE l.departs - d.departs > 60000000) AS missed
FROM linked l JOIN departures d ON l.line_color = d.line_color AND l.direction = d.direction
  AND l.destination_abbr = d.destination_abbr AND l.run = d.run AND l.station_abbr = d.station_abbr
WHERE l.ingested_at < d.ingested_at GROUP BY ALL
