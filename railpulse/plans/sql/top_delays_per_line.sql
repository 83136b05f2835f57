WITH r AS (
  SELECT line_color, delay_seconds, ingested_at, station_abbr, destination_abbr,
         row_number() OVER (PARTITION BY line_color ORDER BY delay_seconds DESC, ingested_at ASC NULLS LAST,
                            station_abbr ASC NULLS LAST, destination_abbr ASC NULLS LAST) AS rank
  FROM trip_log
  WHERE line_color IS NOT NULL AND delay_seconds IS NOT NULL
)
SELECT line_color, rank::INTEGER AS rank, delay_seconds, ingested_at, station_abbr, destination_abbr
FROM r WHERE rank <= 3
