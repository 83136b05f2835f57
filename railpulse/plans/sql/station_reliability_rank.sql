WITH s AS (
  SELECT station_abbr, count(*) AS observations,
         count(*) FILTER (WHERE is_delayed = 'Yes') AS delayed
  FROM trip_log
  WHERE station_abbr IS NOT NULL
  GROUP BY station_abbr
  HAVING count(*) >= 100
)
SELECT station_abbr, observations::BIGINT AS observations, delayed::BIGINT AS delayed,
       delayed::DOUBLE / observations AS delayed_share,
       row_number() OVER (ORDER BY delayed::DOUBLE / observations DESC, station_abbr ASC)::INTEGER AS rank
FROM s
