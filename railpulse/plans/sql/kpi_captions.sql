WITH a AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE is_delayed = 'Yes') AS d,
         max(delay_seconds) AS w
  FROM trip_log
), k AS (
  SELECT CASE WHEN n = 0 THEN NULL ELSE round_even(d::DOUBLE * 100 / n * 10, 0) / 10 END AS p,
         w,
         (SELECT line_color FROM trip_log WHERE delay_seconds = a.w
          ORDER BY line_color ASC NULLS FIRST LIMIT 1) AS l
  FROM a
)
SELECT CASE WHEN p IS NULL THEN NULL ELSE printf('%.1f', p) || '% of all trains' END AS delayed_caption,
       CAST(w AS VARCHAR) || ' sec' AS worst_caption,
       l || ' line' AS worst_line_caption
FROM k
