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
), trains AS (
  SELECT row_number() OVER () AS id, station_abbr, line_color, direction, departs, departs - delay_seconds * 1000000::BIGINT AS planned
  FROM departures
), planned AS (
  SELECT a.id, b.line_color AS to_line, b.direction AS to_direction, arg_min(b.departs, (b.planned, b.departs)) AS connection
  FROM trains a JOIN trains b ON a.station_abbr = b.station_abbr AND a.line_color <> b.line_color AND b.planned >= a.planned + 120000000
  GROUP BY ALL
), taken AS (
  SELECT a.id, b.line_color AS to_line, b.direction AS to_direction, min(b.departs) AS next_departure
  FROM trains a JOIN trains b ON a.station_abbr = b.station_abbr AND a.line_color <> b.line_color AND b.departs >= a.departs
  GROUP BY ALL
)
SELECT station_abbr, line_color AS from_line, direction AS from_direction, to_line, to_direction, count(*) AS connections,
       count(*) FILTER (WHERE connection < departs) AS missed, avg((next_departure - departs) / 60000000.0) AS avg_wait
FROM trains JOIN planned USING (id) LEFT JOIN taken USING (id, to_line, to_direction)
GROUP BY ALL
