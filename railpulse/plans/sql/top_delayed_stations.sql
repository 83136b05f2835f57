WITH m AS (
  SELECT station_name, avg(delay_seconds) AS mean
  FROM trip_log
  WHERE station_name IS NOT NULL
  GROUP BY station_name
  HAVING avg(delay_seconds) IS NOT NULL
), r AS (
  SELECT station_name, mean, row_number() OVER (ORDER BY mean DESC, station_name ASC) AS position
  FROM m
)
SELECT position::INTEGER AS position, station_name, round_even(mean * 10, 0) / 10 AS avg_delay
FROM r
WHERE position <= 10
