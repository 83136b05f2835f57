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
SELECT a.line_color, a.direction, a.destination_abbr, a.station_abbr AS from_station, b.station_abbr AS to_station,
       count(*) AS trains, avg(b.delay_seconds - a.delay_seconds) AS avg_gained
FROM departures a JOIN departures b ON a.line_color = b.line_color AND a.direction = b.direction
  AND a.destination_abbr = b.destination_abbr AND a.run = b.run AND b.stop_no = a.stop_no + 1
GROUP BY ALL
